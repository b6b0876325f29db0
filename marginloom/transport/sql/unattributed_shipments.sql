SELECT file_id, record_no, year, month, carrier, order_ref, total, fate AS cause
FROM shipment_fates
WHERE fate IN ('NOT_INVOICED', 'UNKNOWN_REFERENCE')
