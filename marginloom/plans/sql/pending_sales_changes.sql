WITH timed AS (
    SELECT sale_doc_id, last_day(doc_date) AS month_end, created_at >= last_day(doc_date) + 6 AS is_late FROM sale_docs
)
SELECT sale_doc_id, year, month, 'ADDED' AS change, 0::BIGINT AS lines_before, count(*) AS lines_after,
       0::DECIMAL(18, 2) AS revenue_before, sum(revenue)::DECIMAL(18, 2) AS revenue_after
FROM load_sales_lines JOIN timed USING (sale_doc_id)
WHERE is_late AND month_end IN (SELECT month_end FROM timed WHERE NOT is_late)
GROUP BY sale_doc_id, year, month
