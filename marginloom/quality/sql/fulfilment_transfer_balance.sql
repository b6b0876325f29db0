WITH legs AS (
    SELECT item, year, month, sum(if(movement_type = 2032533506, qty, 0))::DECIMAL(18, 4) AS out_qty,
           sum(if(movement_type = 2032533507, qty, 0))::DECIMAL(18, 4) AS in_qty,
           (out_qty - in_qty)::DECIMAL(18, 4) AS gap_qty
    FROM stock_entry_lines
    WHERE item <> ''
      AND (movement_type = 2032533506 AND party = '70209' OR movement_type = 2032533507 AND reason = 'CAR-AMA')
    GROUP BY item, year, month
)
SELECT l.*, gap_qty * coalesce(unit_cost, 0) AS gap_value,
       (sum(gap_qty) OVER (PARTITION BY item, year ORDER BY month))::DECIMAL(18, 4) AS gap_to_date
FROM legs l LEFT JOIN wap_rollforward USING (item, year, month)
