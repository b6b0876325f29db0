WITH source AS (
    SELECT h.item, m.year, m.month, arg_max(h.cost, h.year * 12 + h.month) AS cost
    FROM costed_months m JOIN erp_cost_history h ON make_date(h.year, h.month, 1) <= m.first_day
    WHERE h.cost IS NOT NULL
    GROUP BY h.item, m.year, m.month
), kits AS (
    SELECT k.kit, k.year, k.month, bool_and(coalesce(NOT b.cyclic AND s.cost > 0, false)) AS complete,
           sum(b.qty::DECIMAL(30, 6) * s.cost)::DECIMAL(18, 4) AS cost
    FROM (SELECT DISTINCT kit, year, month FROM kit_parts JOIN costed_months ON true) k
    LEFT JOIN bom_leaf_explosion b USING (kit)
    LEFT JOIN source s ON s.item = b.leaf AND s.year = k.year AND s.month = k.month
    GROUP BY k.kit, k.year, k.month
)
SELECT item, year, month, CASE WHEN cost > 0 THEN 'MAGAZZINO' ELSE 'COSTO_NON_VALIDO' END AS outcome,
       CASE WHEN cost > 0 THEN cost END AS cost
FROM source
WHERE item NOT IN (SELECT kit FROM kit_parts)
UNION ALL
SELECT kit, year, month, CASE WHEN complete THEN 'KIT' ELSE 'KIT_INCOMPLETO' END, CASE WHEN complete THEN cost END
FROM kits
