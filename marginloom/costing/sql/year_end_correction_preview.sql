WITH real_stock AS (
    SELECT item, sum(opening_qty) AS qty, max(last_cost) AS last_cost
    FROM item_balances WHERE fiscal_year = 2026 GROUP BY item
), base AS (
    SELECT * FROM erp_cost_history WHERE year < 2026
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY year DESC, month DESC) = 1
), bought AS (
    SELECT item, (sum(amount) / nullif(sum(qty), 0))::DECIMAL(28, 10) AS moved_cost
    FROM stock_entry_lines WHERE movement_type = 2032533505 AND year = 2025 GROUP BY item
), chosen AS (
    SELECT item, qty, closing_qty, closing_value,
           CASE WHEN base.cost > 0 AND (moved_cost > 0 AND abs(base.cost - moved_cost) > 0.2 * moved_cost) IS NOT TRUE
                THEN 'ERP' WHEN moved_cost > 0 THEN 'MOVEMENTS' WHEN last_cost > 0 THEN 'LAST_COST' ELSE 'MISSING'
           END AS source,
           (CASE source WHEN 'ERP' THEN base.cost WHEN 'MOVEMENTS' THEN moved_cost WHEN 'LAST_COST' THEN last_cost END
           )::DECIMAL(18, 4) AS cost
    FROM real_stock LEFT JOIN base USING (item) LEFT JOIN bought USING (item)
    WHERE abs(qty) > 0.001 AND (closing_qty IS NULL OR abs(qty - closing_qty) > 0.001)
)
SELECT item, qty::DECIMAL(18, 4) AS qty, source, cost, (qty - coalesce(closing_qty, 0))::DECIMAL(18, 4) AS delta_qty,
       (qty * cost - coalesce(closing_value, 0))::DECIMAL(18, 2) AS delta_value
FROM chosen
