WITH totals AS (
    SELECT trim(item) AS item, year(period_end)::INT AS year, month(period_end)::INT AS month,
           coalesce(opening_qty, 0) AS opening_qty, coalesce(closing_qty, 0) AS closing_qty,
           coalesce(closing_value, 0) AS closing_value, wap_cost AS cost, period_end
    FROM erp_wap
    WHERE depot = '' AND trim(item) <> ''
)
SELECT * EXCLUDE (period_end) FROM totals
QUALIFY row_number() OVER (
    PARTITION BY item, year, month
    ORDER BY period_end DESC, cost DESC NULLS LAST, closing_qty DESC, closing_value DESC, opening_qty DESC) = 1
