-- What a sales line takes from the masters, as text, for every customer and item on a sales document.
WITH of_customers AS (
    SELECT customer, category, coalesce(nullif(trim(category_notes), ''), category, '(n/d)') AS channel
    FROM (SELECT DISTINCT customer FROM sale_docs) LEFT JOIN customer_records USING (customer)
), kit_weights AS (
    SELECT kit AS item, sum(qty * coalesce(gross_weight, 0)) AS kit_weight
    FROM kit_parts LEFT JOIN item_master ON item = component
    GROUP BY kit
), of_items AS (
    SELECT item, CASE WHEN is_good THEN 'MERCE' WHEN NOT is_good THEN 'SERVIZIO' ELSE 'ALTRO' END AS item_kind,
           item_type, coalesce(kit_weight, gross_weight, 0)::DECIMAL(18, 9)::VARCHAR AS unit_weight
    FROM (SELECT DISTINCT trim(item) AS item FROM sale_doc_details)
    LEFT JOIN item_master USING (item) LEFT JOIN kit_weights USING (item)
)
SELECT 'parties' AS source, customer AS code, unnest(['category', 'channel']) AS attribute,
       unnest([category, channel]) AS value
FROM of_customers
UNION ALL
SELECT 'item_master', item, unnest(['item_kind', 'item_type', 'unit_weight']), unnest([item_kind, item_type, unit_weight])
FROM of_items
