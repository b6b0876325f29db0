WITH sources AS (
    SELECT year, item, sum(balance)::DECIMAL(18, 4) AS balance_qty, sum(counted)::DECIMAL(18, 4) AS bin_qty,
           sum(erp)::DECIMAL(18, 4) AS erp_qty
    FROM (
        SELECT fiscal_year AS year, item, opening_qty AS balance, 0 AS counted, 0 AS erp FROM item_balances
        UNION ALL SELECT fiscal_year, item, 0, opening_qty, 0 FROM item_bins
        UNION ALL SELECT year + 1, item, 0, 0, closing_qty FROM erp_cost_history WHERE month = 12)
    WHERE year IN (2025, 2026)
    GROUP BY ALL
)
SELECT *, CASE WHEN erp_qty = 0 THEN 'ERP_ZERO'
               WHEN abs(balance_qty - bin_qty) > 0.001 THEN 'BALANCES_VS_BINS'
               WHEN abs(balance_qty - erp_qty) > 0.001 THEN 'ERP_DIFFERS' ELSE 'OTHER' END AS diagnosis
FROM sources
WHERE abs(balance_qty - bin_qty) > 0.001 OR abs(balance_qty - erp_qty) > 0.001 OR abs(bin_qty - erp_qty) > 0.001
