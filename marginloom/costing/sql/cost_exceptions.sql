WITH kit_months AS (
    SELECT DISTINCT kit, year, month FROM kit_parts JOIN costed_months ON true
), leaf_costs AS (
    SELECT k.*, b.leaf, c.cost
    FROM kit_months k
    LEFT JOIN bom_leaf_explosion b USING (kit)
    LEFT JOIN cost_as_of_month c ON c.item = b.leaf AND c.year = k.year AND c.month = k.month
)
SELECT item, year, month, 'COSTO_NON_VALIDO' AS exception_type, '' AS culprit, NULL::INT AS valid_leaves,
       NULL::INT AS leaves
FROM cost_as_of_month
WHERE cost <= 0 AND item NOT IN (SELECT kit FROM kit_parts)
UNION ALL
SELECT kit, year, month, CASE WHEN cost IS NULL THEN 'COSTO_MANCANTE' ELSE 'COSTO_NON_VALIDO' END, leaf, NULL, NULL
FROM leaf_costs
WHERE leaf IS NOT NULL AND coalesce(cost, 0) <= 0
UNION ALL
SELECT kit, year, month, 'KIT_INCOMPLETO', '', (count(*) FILTER (cost > 0))::INT, count(leaf)::INT
FROM leaf_costs l
ANTI JOIN certified_item_costs c ON c.item = l.kit AND c.year = l.year AND c.month = l.month
GROUP BY kit, year, month
