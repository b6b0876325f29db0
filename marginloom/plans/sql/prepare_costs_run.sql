SELECT m.year, m.month, stock_items, kits, open_exceptions, if(open_exceptions = 0, 'PRONTO', 'CON_ANOMALIE') AS status
FROM costed_months m,
LATERAL (
    SELECT count(*) FILTER (cost_type = 'MAGAZZINO') AS stock_items, count(*) FILTER (cost_type = 'KIT') AS kits
    FROM certified_item_costs c WHERE c.year = m.year AND c.month = m.month),
LATERAL (SELECT count(*) AS open_exceptions FROM cost_exceptions e WHERE e.year = m.year AND e.month = m.month)
