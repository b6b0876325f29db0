SELECT year, month, coalesce(carrier, '') AS carrier, coalesce(destination, '') AS destination, file_id,
       count(*) AS shipments, sum(total)::DECIMAL(18, 2) AS total
FROM carrier_invoice_load
GROUP BY ALL
