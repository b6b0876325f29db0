-- The control figures of every costed month once it is closed.
SELECT year, month, coalesce(line_count, 0) AS line_count, coalesce(revenue, 0) AS revenue, coalesce(mdc1, 0) AS mdc1,
       coalesce(mdc2, 0) AS mdc2, coalesce(mdc3, 0) AS mdc3, stock_items, kits, open_exceptions, status
FROM prepare_costs_run LEFT JOIN period_overview USING (year, month)
