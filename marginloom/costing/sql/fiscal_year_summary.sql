SELECT item, year, count(*)::INT AS months, bool_or(o.item IS NOT NULL) AS overridden,
       arg_min(opening_qty, month) AS opening_qty, arg_min(opening_value, month) AS opening_value,
       arg_max(closing_qty, month) AS closing_qty, arg_max(closing_value, month) AS closing_value,
       arg_max(w.pure_cost, month) AS pure_cost, arg_max(w.charge_cost, month) AS charge_cost
FROM wap_rollforward w LEFT JOIN item_master_overrides o USING (item, year)
GROUP BY item, year
