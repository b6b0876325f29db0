SELECT item, year, month, reason, movement_type, currency, cancelled, sum(qty)::DECIMAL(18, 4) AS qty,
       sum(amount)::DECIMAL(18, 2) AS amount, sum(euros)::DECIMAL(28, 8) AS euro_value
FROM stock_entry_lines
WHERE item <> ''
GROUP BY ALL
