SELECT sale_doc_id, l.year, l.month,
       (row_number() OVER (PARTITION BY l.year, l.month ORDER BY sum(l.revenue) DESC, sale_doc_id))::INT AS position,
       count(*) AS line_count, sum(l.revenue)::DECIMAL(18, 2) AS revenue,
       sum(l.revenue - coalesce(c.amount, 0))::DECIMAL(18, 2) AS mdc1, count(*) - count(c.amount) AS lines_without_cost
FROM sales_in_context l LEFT JOIN cogs_component c USING (sale_doc_id, line_no)
WHERE doc_no ILIKE '%ARREDI%' OR party_name ILIKE '%ARREDI%' OR sale_doc_id::VARCHAR ILIKE '%ARREDI%'
GROUP BY sale_doc_id, l.year, l.month
QUALIFY position <= 300
