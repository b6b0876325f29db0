SELECT year(shipped_on)::INT AS year, customer, party_name AS customer_name, count(*) AS shipments, sum(value) AS value
FROM shipment_cutoff_values LEFT JOIN customer_records USING (customer)
WHERE cause = 'FREE'
GROUP BY ALL
