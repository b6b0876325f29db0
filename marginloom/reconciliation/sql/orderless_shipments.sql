SELECT entry_id,
       CASE WHEN mode = 'NESSUN_ORDINE' THEN 'NO_ORDER' WHEN mode = 'SOLO_ORDINE' THEN 'UNNUMBERED_ORDER'
            WHEN year(invoice_date) < year(shipped_on) THEN 'INVOICED_BEFORE' END AS cause,
       customer, coalesce(party_name, customer) AS customer_name, doc_no, shipped_on, cancelled, invoice_id,
       invoice_date, value
FROM shipped_values JOIN stock_entries USING (entry_id)
LEFT JOIN parties p ON p.party = customer AND party_type = 3211264
WHERE order_no IS NULL AND cause IS NOT NULL
