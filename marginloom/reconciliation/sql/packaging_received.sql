SELECT year, coalesce(party, '') AS supplier, entry_id, sum(euros)::DECIMAL(28, 8) AS received
FROM stock_entry_lines JOIN packaging_items USING (item)
WHERE NOT cancelled AND movement_type = 2032533505 AND reason = 'KLACQ-OA'
GROUP BY ALL
