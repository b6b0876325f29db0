SELECT item, year, month, 'MAGAZZINO' AS cost_type, cost, NULL::INT AS leaves, cost_month
FROM cost_as_of_month
WHERE cost > 0 AND item NOT IN (SELECT kit FROM kit_parts)
UNION ALL
SELECT b.kit, m.year, m.month, 'KIT', sum(b.qty::DECIMAL(30, 6) * c.cost)::DECIMAL(18, 4), count(*)::INT, NULL
FROM bom_leaf_explosion b
JOIN costed_months m ON NOT b.cyclic
LEFT JOIN cost_as_of_month c ON c.item = b.leaf AND c.year = m.year AND c.month = m.month AND c.cost > 0
GROUP BY b.kit, m.year, m.month
HAVING count(c.cost) = count(*)
