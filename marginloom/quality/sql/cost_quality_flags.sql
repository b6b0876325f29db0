WITH compared AS (
    SELECT *, lag(unit_cost) OVER months AS previous,
           lag(charge_cost) OVER months > 0 OR lag(charge_cost, 2) OVER months > 0
               OR lag(charge_cost, 3) OVER months > 0 AS had_charges,
           arg_max(pure_value / bought_qty, year * 12 + month) FILTER (pure_value > 0 AND bought_qty > 0)
               OVER (PARTITION BY item) AS last_price
    FROM wap_rollforward
    LEFT JOIN movement_anomaly_flags USING (item, year, month)
    LEFT JOIN repurchase_price_eur USING (item)
    WINDOW months AS (PARTITION BY item ORDER BY year, month)
)
SELECT item, year, month,
       concat_ws(',',
           CASE WHEN unconverted THEN 'Q4' END,
           CASE WHEN closing_qty < 0 THEN 'Q9' END,
           CASE WHEN erp_cost > 0 AND abs(unit_cost / erp_cost - 1) > 0.05 + 1e-9 THEN 'Q1' END,
           CASE WHEN charge_cost = 0 AND had_charges THEN 'Q3' END,
           CASE WHEN previous > 0 AND abs(unit_cost / previous - 1) > 0.15 + 1e-9 THEN 'Q5' END,
           CASE WHEN previous > 0 AND bought_qty > 0
                 AND abs((pure_value + charge_value) / bought_qty / previous - 1) > 0.15 + 1e-9 THEN 'Q6' END,
           CASE WHEN unmapped THEN 'Q11' END,
           CASE WHEN price_eur > 0 AND abs(last_price / price_eur - 1) > 0.25 + 1e-9 THEN 'Q12' END) AS flags,
       CASE WHEN unconverted OR closing_qty < 0 THEN 'ROSSO' WHEN flags <> '' THEN 'GIALLO' ELSE 'VERDE' END AS level,
       (erp_cost > 0 AND abs(unit_cost / erp_cost - 1) > 0.2 + 1e-9) IS TRUE AS far_off_erp,
       coalesce(erp_cost, 0) = 0 AND unit_cost > 0 AND closing_qty > 0 AS erp_zero
FROM compared
