-- The sales lines with the header, customer and item columns that the components look at, and their weight.
WITH kit_weights AS (
    SELECT kit AS item, sum(qty * coalesce(gross_weight, 0)) AS kit_weight
    FROM kit_parts LEFT JOIN item_master ON item = component
    GROUP BY kit
)
SELECT l.*, d.doc_no, d.doc_type, d.doc_date, d.customer, d.project_code, d.credit_group, d.payment, d.store,
       d.country, x.taxable_amount, x.agent_commission, x.legacy, c.* EXCLUDE (customer), i.item_type, i.type_name,
       i.product_line, i.line_name,
       CASE WHEN d.customer = 'B2B0415' THEN d.customer ELSE c.category END AS rate_key,
       CASE WHEN d.doc_type = 3407876 THEN -1 ELSE 1 END AS sign,
       d.doc_type = 3407876 AND coalesce(d.credit_group NOT IN ('A', 'I', 'C'), true) AS credits_price_only,
       abs(l.qty) * coalesce(k.kit_weight, i.gross_weight, 0) AS line_weight
FROM load_sales_lines l
JOIN sale_docs d USING (sale_doc_id)
JOIN sale_doc_details x USING (sale_doc_id, line_no)
LEFT JOIN customer_records c ON c.customer = d.customer
LEFT JOIN item_master i ON i.item = l.item
LEFT JOIN kit_weights k ON k.item = l.item
