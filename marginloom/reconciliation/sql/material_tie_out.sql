SELECT m.year, m.month, purchases, charges, book_opening, book_closing,
       (purchases + charges + book_opening - book_closing)::DECIMAL(18, 2) AS consumption, cogs,
       (consumption - cogs)::DECIMAL(18, 2) AS delta,
       (SELECT coalesce(sum(opening_value), 0) FROM wap_rollforward w WHERE w.year = m.year AND w.month = 1)
           AS our_opening,
       (SELECT coalesce(sum(closing_value), 0) FROM wap_rollforward w WHERE w.year = m.year AND w.month = m.month)
           AS our_closing
FROM costed_months m,
LATERAL (
    SELECT coalesce(sum(net) FILTER (role = 'ACQUISTO'), 0)::DECIMAL(18, 2) AS purchases,
           coalesce(sum(net) FILTER (role = 'ONERE_ACQUISTO'), 0)::DECIMAL(18, 2) AS charges
    FROM ledger_account_totals x WHERE x.year = m.year AND x.month <= m.month),
LATERAL (
    SELECT coalesce(sum(balance) FILTER (balance_type = 3145728), 0)::DECIMAL(18, 2) AS book_opening,
           coalesce(sum(balance), 0)::DECIMAL(18, 2) AS book_closing
    FROM stock_account_balances x
    WHERE x.year = m.year AND (balance_type = 3145728 OR balance_type = 3145730 AND x.month BETWEEN 1 AND m.month)),
LATERAL (
    SELECT coalesce(sum(amount), 0)::DECIMAL(18, 2) AS cogs
    FROM cogs_component x WHERE x.year = m.year AND x.month <= m.month)
