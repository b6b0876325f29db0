WITH terms AS (
    SELECT year, month, rim_iniz, rim_fin, uscita_prec, uscita_diff, fatt_nonsped::DOUBLE AS fatt_nonsped, sost_sped,
           fba, resi, rettneg, rettpos, ricnf_oneri, -not_invoiced::DOUBLE AS ricnf_nofatt,
           -invoiced_after::DOUBLE AS ricnf_dopo, -invoiced_before::DOUBLE AS ricnf_prec,
           received_later::DOUBLE AS fatt_carico_dopo, without_document::DOUBLE AS glnodoc, cogs::DOUBLE AS cogs,
           bilancio
    FROM bridge_stock_terms JOIN bridge_sales_terms USING (year, month) JOIN purchase_accrual_split USING (year, month)
), measured AS (
    SELECT * FROM terms UNPIVOT (value FOR term IN (
        rim_iniz, rim_fin, uscita_prec, uscita_diff, fatt_nonsped, sost_sped, fba, resi, rettneg, rettpos, ricnf_oneri,
        ricnf_nofatt, ricnf_dopo, ricnf_prec, fatt_carico_dopo, glnodoc, cogs, bilancio))
), grouped AS (
    SELECT year, month, term,
           CASE WHEN term IN ('rim_iniz', 'rim_fin') THEN 'STOCK'
                WHEN term IN ('uscita_prec', 'uscita_diff', 'fatt_nonsped', 'sost_sped', 'fba') THEN 'SALES'
                WHEN term IN ('resi', 'rettneg', 'rettpos') THEN 'ADJUSTMENTS'
                WHEN term IN ('cogs', 'bilancio') THEN 'TOTALS' ELSE 'PURCHASES' END AS term_group,
           value
    FROM measured
    UNION ALL
    SELECT year, month, 'spiegato', 'TOTALS', sum(value) FILTER (term <> 'bilancio') FROM measured GROUP BY year, month
    UNION ALL
    SELECT year, month, 'non_giust', 'TOTALS', sum(if(term = 'bilancio', value, -value))
    FROM measured GROUP BY year, month
)
SELECT *, if(term_group = 'TOTALS', NULL, sum(value) OVER (PARTITION BY year, month, term_group)) AS group_total
FROM grouped
