SELECT item, year, month, opening_qty, closing_qty, cost, closing_qty < 0 AS is_negative,
       (count(*) FILTER (closing_qty < 0) OVER (PARTITION BY item, year))::INT AS negative_months
FROM erp_cost_history
WHERE item IN (SELECT item FROM erp_cost_history WHERE closing_qty < 0)
