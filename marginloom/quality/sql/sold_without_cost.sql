WITH sold AS (
    SELECT year, month, item, count(*) AS line_count, count(DISTINCT sale_doc_id) AS documents,
           sum(qty)::DECIMAL(18, 4) AS qty, sum(revenue)::DECIMAL(18, 2) AS revenue,
           sum(coalesce(legacy.material, 0) * if(qty < 0, -1, 1))::DECIMAL(18, 2) AS legacy_cost
    FROM sales_in_context ANTI JOIN cogs_component USING (sale_doc_id, line_no)
    WHERE item_kind = 'MERCE'
    GROUP BY ALL
)
SELECT s.*, own.cost AS own_cost,
       CASE WHEN certified.cost_type IS NOT NULL THEN 'BY_RULE' WHEN s.qty <= 0.0001 THEN 'NO_NET_SALE'
            WHEN own.cost IS NOT NULL THEN 'OWN_COST'
            WHEN EXISTS (SELECT 1 FROM cost_exceptions e WHERE (e.item, e.year, e.month) = (s.item, s.year, s.month))
                THEN 'MISSING_COMPONENT'
            ELSE 'NO_COST' END AS diagnosis
FROM sold s
LEFT JOIN cost_as_of_month own USING (item, year, month)
LEFT JOIN certified_item_costs certified USING (item, year, month)
