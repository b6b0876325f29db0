SELECT year, month, coalesce(carrier, '(n/d)') AS carrier, count(*) AS shipments,
       sum(total)::DECIMAL(18, 2) AS total,
       sum(if(fate = 'ATTRIBUTED', total, 0))::DECIMAL(18, 2) AS attributed,
       sum(if(fate = 'NOT_INVOICED', total, 0))::DECIMAL(18, 2) AS not_invoiced,
       sum(if(fate = 'UNKNOWN_REFERENCE', total, 0))::DECIMAL(18, 2) AS unknown_reference,
       sum(if(fate = 'RETURN', total, 0))::DECIMAL(18, 2) AS returns,
       sum(if(fate = 'OTHER', total, 0))::DECIMAL(18, 2) AS other
FROM shipment_fates
GROUP BY 1, 2, 3
