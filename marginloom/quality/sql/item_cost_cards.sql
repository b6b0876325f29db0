SELECT y.item, y.year, e.cost AS effective_cost, e.source, p.price_eur, q.level, q.flags,
       coalesce((
           SELECT list({'month': w.month, 'closing_qty': w.closing_qty, 'cost': c.cost} ORDER BY w.month)
           FROM wap_rollforward w LEFT JOIN cost_as_of_month c USING (item, year, month)
           WHERE w.item = y.item AND w.year = y.year), []) AS months,
       coalesce(k.components, []) AS components
FROM (SELECT item, unnest([2025, 2026]) AS year FROM item_master) y
LEFT JOIN effective_item_cost e USING (item)
LEFT JOIN repurchase_price_eur p USING (item)
LEFT JOIN (
    SELECT * FROM cost_quality_flags QUALIFY month = max(month) OVER (PARTITION BY item, year)) q USING (item, year)
LEFT JOIN (
    SELECT d.kit AS item, d.year,
           list({'item': d.component, 'qty': d.qty, 'cost': c.cost} ORDER BY d.component) AS components
    FROM (SELECT kit, component, sum(qty)::DECIMAL(18, 6) AS qty, unnest([2025, 2026]) AS year
          FROM kit_parts GROUP BY kit, component) d
    LEFT JOIN certified_item_costs c ON c.item = d.component AND c.year = d.year AND c.month = 12
    GROUP BY d.kit, d.year) k USING (item, year)
