WITH base AS (
    SELECT * FROM erp_cost_history WHERE year <= 2025
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY year DESC, month DESC) = 1
), changes AS (
    SELECT item, if(year = 2025 AND month = 12, 'UPDATE', 'INSERT') AS action, closing_qty AS old_qty,
           coalesce(book_qty, 0)::DECIMAL(18, 4) AS new_qty, cost,
           (coalesce(book_qty, 0) * cost)::DECIMAL(18, 2) AS new_value
    FROM base
    LEFT JOIN (SELECT item, sum(book_qty) AS book_qty FROM item_balances WHERE fiscal_year = 2025 GROUP BY item)
        USING (item)
    WHERE action = 'UPDATE' OR cost IS NOT NULL
)
SELECT 'ALL' AS scope, * FROM changes WHERE item IN (SELECT item FROM item_balances WHERE fiscal_year = 2025)
UNION ALL
SELECT 'NEGATIVE', * FROM changes
WHERE new_qty >= 0
  AND item IN (SELECT item FROM erp_cost_history GROUP BY item HAVING arg_max(closing_qty, year * 12 + month) < 0)
