WITH spring AS (
    SELECT * FROM wap_rollforward WHERE year = 2026 AND month <= 4
), candidates AS (
    SELECT item, 'RICALCOLO_APR' AS source, 1 AS usual, 3 AS yearly, unit_cost AS cost, pure_cost, charge_cost
    FROM spring WHERE unit_cost > 0 QUALIFY month = max(month) OVER (PARTITION BY item)
    UNION ALL
    SELECT item, 'RISALITA_WAP', 2, 4, arg_max(cost, year * 12 + month), NULL, 0
    FROM erp_cost_history WHERE cost > 0 GROUP BY item
    UNION ALL
    SELECT item, 'MEDIO_NOSTRO', 3, 1,
           (s.qty * s.pure_cost + coalesce(sum(w.pure_value), 0)) / nullif(s.qty + coalesce(sum(w.bought_qty), 0), 0),
           NULL, 0
    FROM opening_stock_seed s LEFT JOIN spring w USING (item) WHERE s.year = 2026 GROUP BY item, s.qty, s.pure_cost
    UNION ALL
    SELECT item, 'MEDIO_LASTCOST', 4, 2, max(last_cost), NULL, 0
    FROM item_balances WHERE fiscal_year IN (2025, 2026) GROUP BY item
)
SELECT item, source, cost, coalesce(pure_cost, cost) AS pure_cost, charge_cost
FROM candidates LEFT JOIN item_master USING (item)
WHERE cost > 0
QUALIFY row_number() OVER (PARTITION BY item ORDER BY if(valuation_type = 11272194, yearly, usual)) = 1
