SELECT s.item, s.year, s.step AS month, s.opening_qty, s.opening_value,
       coalesce(bought_qty, 0) AS bought_qty, coalesce(pure_value, 0) AS pure_value,
       coalesce(charge_value, 0) AS charge_value, coalesce(sold_qty, 0) AS sold_qty,
       coalesce(returned_qty, 0) AS returned_qty, coalesce(adjusted_qty, 0) AS adjusted_qty,
       coalesce(transfer_qty, 0) AS transfer_qty, s.qty AS closing_qty,
       s.qty * pure_cost + s.qty * charge_cost AS closing_value, pure_cost, charge_cost,
       pure_cost + charge_cost AS unit_cost, e.cost AS erp_cost
FROM stock_steps s
LEFT JOIN monthly_stock_movements m ON m.item = s.item AND m.year = s.year AND m.month = s.step
LEFT JOIN erp_cost_history e ON e.item = s.item AND e.year = s.year AND e.month = s.step
WHERE s.active
