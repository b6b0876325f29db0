WITH flows AS (
    SELECT year, month,
           CASE WHEN movement_type = 2032533506 AND party IS DISTINCT FROM '70209' THEN 'SOLD'
                WHEN movement_type = 2032533509 THEN 'RETURNED'
                WHEN movement_type = 2032533507 AND reason IN ('KLRI-P-A', 'RI-POS') THEN 'ADJUSTED_UP'
                WHEN movement_type = 2032533507 AND reason IN ('KLRI-N-A', 'RI-NEG', 'KLR-FORA') THEN 'ADJUSTED_DOWN'
           END AS flow,
           coalesce(reason, '') AS reason, item, sum(qty)::DECIMAL(18, 4) AS qty
    FROM stock_entry_lines ANTI JOIN packaging_items USING (item)
    WHERE NOT cancelled AND item <> ''
    GROUP BY ALL
)
SELECT f.*, qty * coalesce(unit_cost, 0) AS value
FROM flows f LEFT JOIN wap_rollforward USING (item, year, month)
WHERE flow IS NOT NULL
