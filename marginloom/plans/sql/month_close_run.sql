WITH early_docs AS MATERIALIZED (
    FROM sale_docs WHERE created_at < '2026-01-06'
), early_entries AS MATERIALIZED (
    FROM stock_entries WHERE created_at < '2026-01-06'
), resolved AS (
    SELECT year, month, count(*) AS resolved_exceptions
    FROM RERUN(cost_exceptions, stock_entries := early_entries)
    ANTI JOIN cost_exceptions USING (item, year, month, exception_type, culprit)
    GROUP BY year, month
), changed AS (
    SELECT earlier.year, earlier.month, count(*) AS changed_lines
    FROM RERUN(line_margins, sale_docs := early_docs, stock_entries := early_entries) earlier
    JOIN line_margins now USING (sale_doc_id, line_no)
    WHERE now.mdc3 <> earlier.mdc3
    GROUP BY ALL
)
SELECT 1 AS close_round, *, 0::BIGINT AS resolved_exceptions, 0::BIGINT AS changed_lines
FROM RERUN(closed_month_status, sale_docs := early_docs, stock_entries := early_entries)
UNION ALL
SELECT 2, s.*, coalesce(resolved_exceptions, 0), coalesce(changed_lines, 0)
FROM closed_month_status s LEFT JOIN resolved USING (year, month) LEFT JOIN changed USING (year, month)
