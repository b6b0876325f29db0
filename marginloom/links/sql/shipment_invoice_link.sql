WITH candidates AS (
    SELECT entry_id, shipped_on, 0 AS route, sale_doc_id AS invoice_id, doc_date AS invoice_date
    FROM shipment_order_link s
    JOIN stock_entries e USING (entry_id)
    JOIN sale_docs d ON d.doc_no = e.doc_no AND d.customer = s.customer AND year(d.doc_date) = year(s.shipped_on)
    WHERE d.doc_type IN (3407874, 3407878)
    UNION ALL
    SELECT entry_id, shipped_on, c.route, invoice_id, invoice_date
    FROM shipment_order_link JOIN order_invoice_candidates c USING (order_id)
), best AS (
    SELECT * FROM candidates
    WHERE abs(invoice_date - shipped_on) <= 180
    QUALIFY row_number() OVER (
        PARTITION BY entry_id ORDER BY route, abs(invoice_date - shipped_on), invoice_date, invoice_id) = 1
)
SELECT entry_id, customer, s.shipped_on, order_id, order_no, invoice_id, invoice_date,
       CASE WHEN invoice_id IS NOT NULL THEN ['AMAZON_FBA', 'B2C', 'AMAZON', 'B2B_DDT'][best.route + 1]
            WHEN order_reason = 'KLSOSTA' THEN 'SOSTITUZIONE'
            WHEN order_id IS NOT NULL THEN 'SOLO_ORDINE' ELSE 'NESSUN_ORDINE' END AS mode
FROM shipment_order_link s LEFT JOIN best USING (entry_id)
