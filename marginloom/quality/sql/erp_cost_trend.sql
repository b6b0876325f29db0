WITH costs AS (
    SELECT *, make_date(year, month, 1) AS first_day FROM erp_cost_history WHERE cost > 0
), latest AS (
    SELECT * FROM costs QUALIFY first_day = max(first_day) OVER (PARTITION BY item)
)
SELECT l.item, l.first_day AS current_month, l.cost AS current_cost, e.first_day AS earlier_month,
       e.cost AS earlier_cost, l.closing_qty AS stock, 100 * (l.cost - e.cost) / e.cost AS pct
FROM latest l ASOF JOIN costs e ON e.item = l.item AND (l.first_day - INTERVAL 6 MONTH)::DATE >= e.first_day
WHERE abs(l.cost - e.cost) > 0.001
ORDER BY round(abs(pct), 10) DESC, l.item
LIMIT 600
