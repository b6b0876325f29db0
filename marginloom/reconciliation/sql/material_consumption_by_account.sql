WITH parts AS (
    SELECT year, month, account, role AS part, net AS amount FROM ledger_account_totals
    UNION ALL SELECT year, 1, account, 'OPENING', balance FROM stock_account_balances WHERE balance_type = 3145728
    UNION ALL SELECT year, month, account, 'CHANGE', balance FROM stock_account_balances WHERE balance_type = 3145730
), sums AS (
    SELECT m.year, m.month, account, sum(if(part = 'ACQUISTO', amount, 0))::DECIMAL(18, 2) AS purchases,
           sum(if(part = 'ONERE_ACQUISTO', amount, 0))::DECIMAL(18, 2) AS charges,
           sum(if(part = 'OPENING', amount, 0))::DECIMAL(18, 2) AS book_opening,
           sum(if(part IN ('OPENING', 'CHANGE'), amount, 0))::DECIMAL(18, 2) AS book_closing
    FROM costed_months m JOIN parts p ON p.year = m.year AND p.month BETWEEN 1 AND m.month
    GROUP BY ALL
)
SELECT *, (purchases + charges + book_opening - book_closing)::DECIMAL(18, 2) AS consumption
FROM sums
WHERE purchases <> 0 OR charges <> 0 OR book_opening <> 0 OR book_closing <> 0
