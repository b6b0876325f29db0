WITH early_docs AS MATERIALIZED (FROM sale_docs WHERE created_at < '2026-10-06')
SELECT now.*, earlier.invoice_id AS earlier_invoice_id
FROM order_invoice_bridge now JOIN RERUN(order_invoice_bridge, sale_docs := early_docs) earlier USING (order_id)
WHERE now.invoice_id IS DISTINCT FROM earlier.invoice_id
