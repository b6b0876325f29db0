WITH periods AS (
    SELECT a.year AS y, a.month AS first_month, b.month AS last_month, a.first_day AS opens, b.last_day AS closes
    FROM costed_months a JOIN costed_months b ON a.year = b.year AND a.month <= b.month
), stock AS (
    SELECT year, month, item IN (SELECT item FROM packaging_items) AS is_packaging, sum(opening_value) AS opening,
           sum(closing_value) AS closing, sum(returned_qty * unit_cost) AS returned,
           sum(transfer_qty * unit_cost) AS transferred, sum(charge_value) AS loaded
    FROM wap_rollforward GROUP BY ALL
), monthly (year, month, name, amount) AS (
    SELECT year, month, if(role = 'ACQUISTO', 'purchases', 'charges'), net::DOUBLE FROM ledger_account_totals
    WHERE role IN ('ACQUISTO', 'ONERE_ACQUISTO')
    UNION ALL SELECT year, month, 'all_cogs', sum(amount) FROM cogs_component GROUP BY ALL
    UNION ALL SELECT year, month, 'cogs', sum(amount) FROM product_cogs_lines GROUP BY ALL
    UNION ALL SELECT year, month, unnest(['resi', 'fba', 'loaded']), unnest([-returned, -transferred, loaded])
              FROM stock WHERE NOT is_packaging
    UNION ALL SELECT year, month, 'rettneg', value FROM stock_flow_values WHERE flow = 'ADJUSTED_DOWN'
    UNION ALL SELECT year, month, 'rettpos', -value FROM stock_flow_values WHERE flow = 'ADJUSTED_UP'
    UNION ALL SELECT year(shipped_on), month(shipped_on), 'sost_sped', delta FROM shipping_substitutions
    UNION ALL SELECT year(shipped_on), month(shipped_on), 'uscita_diff', value FROM shipment_cutoff_values
              WHERE cause = 'NOT_INVOICED'
    UNION ALL SELECT year(accrual_date), month(accrual_date), 'glnodoc', net FROM ledger_posting_worklist
              WHERE issue = 'NO_DOCUMENT'
    UNION ALL SELECT year, month, 'received', sum(euros) FROM product_purchase_lines GROUP BY ALL
    UNION ALL SELECT year(accrual_date), month(accrual_date), unnest(['box_ledger', 'box_direct']),
                     unnest([1, (ref_type <> 27066402)::INT]) * if(side = 4980736, amount, -amount)
              FROM ledger_lines WHERE account = '06021505'
    UNION ALL SELECT year(e.posting_date), month(e.posting_date), 'box_received', received
              FROM packaging_received JOIN stock_entries e USING (entry_id)
), amounts AS (
    SELECT p.*, name, amount FROM periods p LEFT JOIN monthly ON year = y AND month BETWEEN first_month AND last_month
    UNION ALL SELECT p.*, unnest(['our_opening', 'box_opening']), unnest([1, is_packaging::INT]) * opening
              FROM periods p JOIN stock ON year = y AND month = first_month
    UNION ALL SELECT p.*, unnest(['our_closing', 'box_closing']), unnest([1, is_packaging::INT]) * closing
              FROM periods p JOIN stock ON year = y AND month = last_month
    UNION ALL SELECT p.*, unnest(['book_opening', 'book_closing']), unnest([book_opening, book_closing])
              FROM periods p JOIN material_tie_out ON year = y AND month = last_month
    UNION ALL SELECT p.*, 'earlier_change', book_closing - book_opening
              FROM periods p JOIN material_tie_out ON year = y AND month = first_month - 1
    UNION ALL SELECT p.*, 'fatt_nonsped', -sum(amount)
              FROM periods p JOIN product_cogs_lines ON year = y AND month BETWEEN first_month AND last_month
              SEMI JOIN orders_open_at_closes o ON o.order_no = sale_doc_id::VARCHAR AND closing_date = closes
              GROUP BY ALL
    UNION ALL SELECT p.*, 'uscita_prec', value
              FROM periods p JOIN shipped_values ON shipped_on BETWEEN opens AND closes AND invoice_date < opens
              WHERE order_no NOT LIKE '1300%'
    UNION ALL SELECT p.*, CASE WHEN accrued_on IS NULL THEN 'ricnf_nofatt' WHEN accrued_on < opens THEN 'ricnf_prec'
                               WHEN accrued_on > closes THEN 'ricnf_dopo' END, -sum(value)
              FROM periods p JOIN receipt_invoice_link ON received_on BETWEEN opens AND closes GROUP BY ALL
    UNION ALL SELECT p.*, 'fatt_carico_dopo', sum(value)
              FROM periods p JOIN receipt_invoice_link ON accrued_on BETWEEN opens AND closes
              WHERE received_on > closes AND year(received_on) = y GROUP BY ALL
), wide AS (
    SELECT coalesce(COLUMNS(* EXCLUDE (opens, closes)), 0) AS "\0" FROM amounts PIVOT (fsum(amount) FOR name IN (
        'purchases', 'charges', 'all_cogs', 'cogs', 'resi', 'fba', 'loaded', 'rettneg', 'rettpos', 'sost_sped',
        'uscita_diff', 'glnodoc', 'received', 'box_ledger', 'box_direct', 'box_received', 'our_opening', 'box_opening',
        'our_closing', 'box_closing', 'book_opening', 'book_closing', 'earlier_change', 'fatt_nonsped', 'uscita_prec',
        'ricnf_nofatt', 'ricnf_prec', 'ricnf_dopo', 'fatt_carico_dopo'))
), derived AS (
    SELECT *, purchases + charges + book_opening - book_closing AS consumption, book_opening - our_opening AS rim_iniz,
           our_closing - book_closing AS rim_fin, charges - loaded AS ricnf_oneri,
           consumption - box_opening + box_closing AS bilancio,
           cogs + rim_iniz + rim_fin + uscita_prec + uscita_diff + fatt_nonsped + sost_sped + fba + resi + rettneg
               + rettpos + ricnf_oneri + ricnf_nofatt + ricnf_dopo + ricnf_prec + fatt_carico_dopo
               + glnodoc AS spiegato,
           bilancio - spiegato AS non_giust, consumption - all_cogs AS delta, purchases + charges AS ledger,
           ledger - received AS difference, box_ledger - box_received AS box_difference,
           box_difference - box_direct AS box_residual
    FROM wide
)
SELECT y::INT AS year, first_month::INT AS first_month, last_month::INT AS last_month,
       CASE WHEN name LIKE 'box%' THEN 'PACKAGING' WHEN name IN ('ledger', 'received', 'difference') THEN 'PURCHASES'
            WHEN name IN ('purchases', 'charges', 'book_opening', 'book_closing', 'consumption', 'all_cogs', 'delta',
                          'our_opening', 'our_closing', 'earlier_change') THEN 'TIE_OUT' ELSE 'BRIDGE' END AS report,
       regexp_replace(name, '^(box|all)_', '') AS measure, value
FROM derived
UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (y, first_month, last_month, loaded, box_opening, box_closing))))
