WITH kits AS (
    SELECT kit AS item, if(bool_and(e.cost IS NOT NULL AND NOT b.cyclic), 'KIT', 'KIT_INCOMPLETO') AS source,
           coalesce(sum(b.qty * e.cost), 0) AS cost, coalesce(sum(b.qty * e.charge_cost), 0) AS charge_cost
    FROM (SELECT DISTINCT kit FROM kit_parts)
    LEFT JOIN bom_leaf_explosion b USING (kit)
    LEFT JOIN effective_item_cost e ON e.item = b.leaf
    GROUP BY kit
), priced AS (
    SELECT file_id, line_no, item, valuation, qty, price, report_value,
           coalesce(k.source, e.source, if(price <> 0, 'MEDIO_REPORT', 'MANCANTE')) AS source,
           coalesce(k.cost, e.cost, price) AS unit_cost, coalesce(k.charge_cost, e.charge_cost, 0) AS charge_cost
    FROM stock_report_load LEFT JOIN kits k USING (item) LEFT JOIN effective_item_cost e USING (item)
)
SELECT *, qty * unit_cost AS our_value,
       if(abs(our_value - report_value) < 1e-7, 0, our_value - report_value) AS delta,
       source NOT IN ('MEDIO_REPORT', 'MANCANTE') AND unit_cost > 0 AND price > 0
           AND (price * 2 < unit_cost::DECIMAL(28, 8) OR price > unit_cost::DECIMAL(28, 8) * 2) AS suspicious
FROM priced
