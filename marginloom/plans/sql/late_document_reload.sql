WITH timed AS (
    SELECT *, created_at >= make_date(year, month, 6) + INTERVAL 1 MONTH AS is_late
    FROM load_sales_lines JOIN sale_docs USING (sale_doc_id)
)
SELECT year, month, count(*) FILTER (NOT is_late) AS lines_first,
       sum(if(is_late, 0, revenue))::DECIMAL(18, 2) AS revenue_first, count(*) AS lines_final,
       sum(revenue)::DECIMAL(18, 2) AS revenue_final, count(DISTINCT sale_doc_id) FILTER (is_late) AS late_documents
FROM timed
GROUP BY ALL
