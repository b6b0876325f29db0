SELECT w.item, m.year, m.month, w.unit_cost::DECIMAL(28, 8)::DECIMAL(18, 4) AS cost,
       make_date(w.year, w.month, 1) AS cost_month, datediff('month', cost_month, m.first_day)::INT AS months_back
FROM costed_months m JOIN wap_rollforward w ON make_date(w.year, w.month, 1) <= m.first_day
WHERE w.unit_cost > 0
QUALIFY row_number() OVER (PARTITION BY w.item, m.first_day ORDER BY w.year DESC, w.month DESC) = 1
