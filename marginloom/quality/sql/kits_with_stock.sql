SELECT item, year, month, closing_qty AS stock, unit_cost, component_count
FROM wap_rollforward
JOIN (SELECT kit AS item, count(*)::INT AS component_count FROM kit_parts GROUP BY kit) USING (item)
QUALIFY row_number() OVER (PARTITION BY item ORDER BY year DESC, month DESC) = 1 AND closing_qty > 0.001
