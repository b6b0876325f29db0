WITH shipped AS (
    SELECT year, item, sum(qty) AS qty, coalesce(max(cost), 0) AS cost
    FROM stock_entry_lines LEFT JOIN certified_item_costs USING (item, year, month)
    ANTI JOIN packaging_items USING (item)
    WHERE NOT cancelled AND movement_type = 2032533506 AND item <> ''
    GROUP BY ALL
), sold AS (
    SELECT * FROM load_sales_lines ANTI JOIN packaging_items USING (item)
), invoiced AS (
    SELECT year, item, sum(qty) AS qty
    FROM (SELECT year, item, qty FROM sold
          UNION ALL SELECT year, component, s.qty * k.qty FROM sold s JOIN kit_parts k ON kit = item)
    GROUP BY ALL
)
SELECT year, item, s.qty::DECIMAL(18, 4) AS shipped_qty, coalesce(i.qty, 0)::DECIMAL(28, 10) AS invoiced_qty, cost,
       ((shipped_qty - invoiced_qty) * cost)::DECIMAL(18, 2) AS gap_value
FROM shipped s LEFT JOIN invoiced i USING (year, item)
WHERE abs(gap_value) > 1
