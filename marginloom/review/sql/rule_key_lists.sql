WITH sold AS (
    SELECT 'CHANNEL' AS key_kind, channel AS code, NULL AS label, count(*) AS line_count
    FROM load_sales_lines JOIN document_weight_geography USING (sale_doc_id)
    GROUP BY channel
    UNION ALL
    SELECT 'ITEM_TYPE', trim(item_type), max(type_name), count(*)
    FROM sales_in_context
    WHERE trim(item_type) <> ''
    GROUP BY trim(item_type)
)
SELECT *, if(key_kind = 'CHANNEL',
             (SELECT count(*) FROM tariff_load WHERE channel = code),
             (SELECT count(*) FROM rate_rules WHERE kind = 'COMMISSION' AND item_type = code)) AS rule_count
FROM sold
