WITH values_shipped AS (
    SELECT entry_id, sum(qty * unit_cost) AS value
    FROM stock_entry_lines JOIN wap_rollforward USING (item, year, month) ANTI JOIN packaging_items USING (item)
    GROUP BY entry_id
), judged AS (
    SELECT entry_id, customer, shipped_on,
           CASE WHEN mode = 'SOSTITUZIONE' OR order_no LIKE '1300%' THEN 'FREE'
                WHEN order_no IS NULL THEN NULL
                WHEN year(invoice_date) < year(shipped_on) THEN 'INVOICED_BEFORE'
                WHEN mode = 'SOLO_ORDINE'
                 AND entry_id NOT IN (SELECT entry_id FROM match_decisions_apply WHERE state = 'CONFERMATO')
                    THEN 'NOT_INVOICED' END AS cause,
           coalesce(value, 0) AS value
    FROM shipment_invoice_link LEFT JOIN values_shipped USING (entry_id)
)
SELECT * FROM judged WHERE cause IS NOT NULL
