SELECT year, month, line_count,
       (SELECT count(*) FROM active_component_amounts c WHERE c.year = m.year AND c.month = m.month) AS component_rows,
       revenue, mdc1, mdc2, mdc3,
       NOT EXISTS (SELECT 1 FROM certified_item_costs c WHERE c.year = m.year AND c.month = m.month) AS cost_warning
FROM period_overview m
