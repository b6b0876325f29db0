WITH early_docs AS MATERIALIZED (FROM sale_docs WHERE created_at < '2025-04-06'),
early_parties AS MATERIALIZED (FROM parties WHERE party IN (SELECT customer FROM early_docs)),
early_items AS MATERIALIZED (
    FROM item_master WHERE item IN (SELECT trim(item) FROM sale_doc_details JOIN early_docs USING (sale_doc_id))
), loaded AS (
    SELECT year, month, revenue, unnest(['parties', 'item_master']) AS source, unnest([customer, item]) AS code
    FROM RERUN(load_sales_lines, parties := early_parties) JOIN sale_docs USING (sale_doc_id)
)
SELECT year, month, source, code, attribute, was.value AS loaded_value, now.value AS current_value,
       count(*) AS line_count, sum(revenue)::DECIMAL(18, 2) AS revenue
FROM loaded
JOIN master_attributes now USING (source, code)
JOIN RERUN(master_attributes, parties := early_parties, item_master := early_items) was USING (source, code, attribute)
WHERE was.value IS DISTINCT FROM now.value
GROUP BY ALL
