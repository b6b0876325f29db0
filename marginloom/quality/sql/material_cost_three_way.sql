WITH sold AS (
    SELECT l.year, l.month, item, sum(qty) AS qty, coalesce(sum(c.amount), 0) AS our_cost,
           sum(coalesce(legacy.material, 0) * if(qty < 0, -1, 1)) AS legacy_cost
    FROM sales_in_context l LEFT JOIN cogs_component c USING (sale_doc_id, line_no)
    GROUP BY ALL
)
SELECT s.year, s.month, s.item, qty::DECIMAL(18, 4) AS qty, our_cost::DECIMAL(18, 2) AS our_cost,
       h.cost AS erp_unit_cost, (qty * h.cost)::DECIMAL(28, 8) AS erp_cost, legacy_cost::DECIMAL(18, 2) AS legacy_cost,
       (our_cost - legacy_cost)::DECIMAL(18, 2) AS gap
FROM sold s
ASOF LEFT JOIN (SELECT * FROM erp_cost_history WHERE cost > 0) h
    ON h.item = s.item AND s.year * 12 + s.month >= h.year * 12 + h.month
