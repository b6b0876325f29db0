-- Every invoice of the right customer that an order leads to, with the route.
WITH billing AS (
    SELECT origin_id, derived_id FROM cross_references WHERE derived_type IN (27066387, 27066391, 27066389)
), leads AS (
    SELECT order_id, 1 AS route, sale_doc_id FROM sale_orders JOIN sale_docs ON sale_doc_id::VARCHAR = trim(order_no)
    UNION
    SELECT origin_id, 2, derived_id FROM billing
    UNION
    SELECT x.origin_id, 3, b.derived_id
    FROM cross_references x JOIN billing b ON b.origin_id = x.derived_id AND x.derived_type = 27066383
)
SELECT order_id, route, sale_doc_id AS invoice_id, d.doc_date AS invoice_date
FROM leads
JOIN sale_orders o USING (order_id)
JOIN sale_docs d USING (sale_doc_id)
LEFT JOIN customer_records c ON c.customer = o.customer
WHERE d.doc_type IN (3407874, 3407878) AND d.customer IN (o.customer, nullif(c.invoicing_customer, ''))
