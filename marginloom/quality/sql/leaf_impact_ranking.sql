SELECT year, month, culprit AS leaf, count(DISTINCT item) AS kits,
       count(DISTINCT item) FILTER (sale_doc_id IS NOT NULL) AS sold_kits,
       list(DISTINCT item ORDER BY item) AS blocked_kits,
       (row_number() OVER (PARTITION BY year, month ORDER BY sold_kits DESC, kits DESC, culprit))::INT AS position
FROM cost_exceptions LEFT JOIN load_sales_lines USING (item, year, month)
WHERE culprit <> ''
GROUP BY year, month, culprit
