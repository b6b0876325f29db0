-- Every ledger line with its net, its accrual month, and its account's role if it has one.
SELECT *, year(accrual_date)::INT AS year, month(accrual_date)::INT AS month,
       (coalesce(amount, 0) * if(side = 4980736, 1, -1))::DECIMAL(18, 2) AS net,
       CASE WHEN account IN ('06011000', '06011002') THEN 'ACQUISTO'
            WHEN account IN ('06013000', '06014000', '06014001', '06014002', '06015000', '06015001')
                THEN 'ONERE_ACQUISTO'
            WHEN account IN ('00041000', '00041100', '00041200', '00041300') THEN 'RIMANENZE'
            WHEN regexp_full_match(account, '0602160[0-7]|0602161[0-3]') THEN 'COSTO' END AS role
FROM ledger_lines
