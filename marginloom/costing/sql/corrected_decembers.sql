-- The December rows that correcting all items of each costed year writes.
WITH books AS (
    SELECT item, year, sum(book_qty)::DECIMAL(18, 4) AS qty
    FROM item_balances JOIN costed_years ON year = fiscal_year GROUP BY item, year
), bases AS (
    SELECT b.*, h.year = b.year AND h.month = 12 AS has_december, h.opening_qty, h.cost
    FROM books b JOIN erp_cost_history h ON h.item = b.item AND h.year <= b.year
    QUALIFY row_number() OVER (PARTITION BY b.item, b.year ORDER BY h.year DESC, h.month DESC) = 1
)
SELECT item, year, 12 AS month, if(has_december, opening_qty, qty) AS opening_qty, qty AS closing_qty,
       (qty::DECIMAL(28, 4) * cost)::DECIMAL(18, 2) AS closing_value, cost
FROM bases WHERE has_december OR cost IS NOT NULL
