SELECT year, count(DISTINCT item) FILTER (closing_qty < 0) AS negative_items,
       count(*) FILTER (closing_qty < 0) AS negative_rows
FROM erp_cost_history
GROUP BY year
