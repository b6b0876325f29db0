SELECT year, month, coalesce(carrier, '(n/d)') AS carrier, coalesce(destination, '(n/d)') AS destination,
       count(*) AS shipments, sum(total)::DECIMAL(18, 2) AS total, max(loaded_at) AS loaded_at,
       year * 100 + month IN (SELECT year * 100 + month FROM transport_component) AS processed
FROM carrier_invoice_load
GROUP BY 1, 2, 3, 4
