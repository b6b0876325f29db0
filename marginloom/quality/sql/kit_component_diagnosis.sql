SELECT p.kit, e.year, e.month, p.component, sum(p.qty)::DECIMAL(18, 6) AS qty,
       coalesce(c.cost_type, own.exception_type, 'COSTO_MANCANTE') AS outcome, c.cost
FROM cost_exceptions e
JOIN kit_parts p ON p.kit = e.item
LEFT JOIN certified_item_costs c ON c.item = p.component AND c.year = e.year AND c.month = e.month
LEFT JOIN cost_exceptions own
    ON own.item = p.component AND own.year = e.year AND own.month = e.month AND own.culprit = ''
WHERE e.exception_type = 'KIT_INCOMPLETO'
GROUP BY ALL
