SELECT item, year, month,
       coalesce(sum(qty) FILTER (movement_type = 2032533505), 0)::DECIMAL(18, 4) AS bought_qty,
       coalesce(sum(euros) FILTER (movement_type = 2032533505 AND is_pure), 0)::DECIMAL(28, 8) AS pure_value,
       coalesce(sum(euros) FILTER (movement_type = 2032533505 AND NOT is_pure), 0)::DECIMAL(28, 8) AS charge_value,
       coalesce(sum(qty) FILTER (movement_type = 2032533506 AND party IS DISTINCT FROM '70209'), 0)::DECIMAL(18, 4)
           AS sold_qty,
       coalesce(sum(qty) FILTER (movement_type = 2032533509), 0)::DECIMAL(18, 4) AS returned_qty,
       sum(CASE WHEN reason IN ('KLRI-P-A', 'RI-POS') THEN qty
                WHEN reason IN ('KLRI-N-A', 'RI-NEG', 'KLR-FORA') THEN -qty ELSE 0 END)::DECIMAL(18, 4) AS adjusted_qty,
       sum(CASE WHEN reason = 'CAR-AMA' THEN qty
                WHEN movement_type = 2032533506 AND party = '70209' THEN -qty ELSE 0 END)::DECIMAL(18, 4)
           AS transfer_qty
FROM stock_entry_lines
WHERE NOT cancelled AND item <> ''
GROUP BY ALL
