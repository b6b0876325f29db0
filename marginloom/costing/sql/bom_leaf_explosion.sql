WITH RECURSIVE paths AS (
    SELECT kit, component, qty, [kit] AS visited FROM kit_parts
    UNION ALL
    SELECT p.kit, k.component, (p.qty * k.qty)::DECIMAL(38, 6), list_append(p.visited, p.component)
    FROM paths p JOIN kit_parts k ON k.kit = p.component
    WHERE NOT list_contains(p.visited, p.component)
)
SELECT kit, component AS leaf, sum(qty)::DECIMAL(18, 6) AS qty, max(len(visited))::INT AS depth,
       kit IN (SELECT kit FROM paths WHERE list_contains(visited, component)) AS cyclic
FROM paths
WHERE component NOT IN (SELECT kit FROM kit_parts)
GROUP BY kit, component
