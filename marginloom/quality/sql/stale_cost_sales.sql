SELECT year, month, item, cost_month, datediff('month', cost_month, make_date(year, month, 1))::INT AS months_back,
       count(*) AS line_count, sum(revenue)::DECIMAL(18, 2) AS revenue
FROM load_sales_lines JOIN certified_item_costs USING (item, year, month)
WHERE cost_month < make_date(year, month, 1)
GROUP BY ALL
