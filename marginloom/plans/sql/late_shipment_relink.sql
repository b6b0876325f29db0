WITH early_docs AS MATERIALIZED (FROM sale_docs WHERE created_at < '2026-10-06'),
early_entries AS MATERIALIZED (FROM stock_entries WHERE created_at < '2026-10-06')
SELECT now.*, earlier.invoice_id AS earlier_invoice_id
FROM shipment_invoice_link now
LEFT JOIN RERUN(shipment_invoice_link, sale_docs := early_docs, stock_entries := early_entries) earlier USING (entry_id)
WHERE year(now.shipped_on) = 2026 AND now.invoice_id IS DISTINCT FROM earlier.invoice_id
