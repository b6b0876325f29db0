-- The outbound shipments that a tariff is derived from.
SELECT year, coalesce(upper(nation), 'ITALIA') AS nation, weight_from, weight_to, order_ref, total
FROM carrier_invoice_load JOIN weight_bands ON weight_from <= weight AND weight < weight_to
WHERE shipment_type = 'SPEDIZIONE' AND total > 0 AND weight > 0
