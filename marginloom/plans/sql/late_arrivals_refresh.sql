WITH early_docs AS MATERIALIZED (
    FROM sale_docs WHERE created_at < '2026-10-06'
), early_entries AS MATERIALIZED (
    FROM stock_entries WHERE created_at < '2026-10-06'
), late_months AS (
    SELECT DISTINCT year(doc_date)::INT AS year, month(doc_date)::INT AS month, true AS reloaded
    FROM sale_docs WHERE created_at >= '2026-10-06'
), moved AS (
    FROM monthly_stock_movements EXCEPT FROM RERUN(monthly_stock_movements, stock_entries := early_entries)
)
SELECT year, month, coalesce(reloaded, false) AS reloaded,
       coalesce(year >= (SELECT min(moved.year) FROM moved), false) AS recertified,
       earlier.line_count AS line_count_before, earlier.revenue AS revenue_before,
       earlier.mdc1 AS mdc1_before, earlier.mdc2 AS mdc2_before, earlier.mdc3 AS mdc3_before,
       now.line_count, now.revenue, now.mdc1, now.mdc2, now.mdc3
FROM closed_month_status now
JOIN RERUN(closed_month_status, sale_docs := early_docs, stock_entries := early_entries) earlier USING (year, month)
LEFT JOIN late_months USING (year, month)
