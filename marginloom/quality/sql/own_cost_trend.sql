WITH costs AS (
    SELECT * FROM wap_rollforward WHERE unit_cost > 0
), latest AS (
    SELECT * FROM costs QUALIFY month = max(month) OVER (PARTITION BY item, year)
)
SELECT l.year, l.item, l.month AS current_month, l.unit_cost AS current_cost, e.month AS earlier_month,
       e.unit_cost AS earlier_cost, l.closing_qty AS stock, 100 * (l.unit_cost - e.unit_cost) / e.unit_cost AS pct
FROM latest l ASOF JOIN costs e ON e.item = l.item AND e.year = l.year AND l.month - 3 >= e.month
WHERE abs(round(pct, 6)) >= 10
QUALIFY row_number() OVER (PARTITION BY l.year ORDER BY abs(round(pct, 6)) DESC, l.item) <= 600
