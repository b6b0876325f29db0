SELECT year, item, opening_qty, unit_cost, erp_cost, opening_qty * (erp_cost - unit_cost) AS drift
FROM wap_rollforward
WHERE month = 1 AND opening_qty > 0 AND abs(round(drift, 6)) > 1
QUALIFY row_number() OVER (PARTITION BY year ORDER BY abs(round(drift, 6)) DESC, item) <= 300
