-- Each billed shipment with where its cost goes.
SELECT *, CASE
    WHEN shipment_type = 'RIENTRO' THEN 'RETURN'
    WHEN shipment_type IS DISTINCT FROM 'SPEDIZIONE' THEN 'OTHER'
    WHEN order_ref IN (SELECT order_no FROM order_invoice_bridge WHERE invoice_id IS NOT NULL) THEN 'ATTRIBUTED'
    WHEN order_ref IN (SELECT order_no FROM order_invoice_bridge) THEN 'NOT_INVOICED'
    ELSE 'UNKNOWN_REFERENCE' END AS fate
FROM carrier_invoice_load
