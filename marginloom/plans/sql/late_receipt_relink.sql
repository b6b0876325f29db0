WITH early_docs AS MATERIALIZED (FROM purchase_docs WHERE doc_date < '2026-10-06'),
early_postings AS MATERIALIZED (FROM ledger_lines WHERE posting_date < '2026-10-06'),
early_entries AS MATERIALIZED (FROM stock_entries WHERE created_at < '2026-10-06')
SELECT now.*, earlier.invoice_id AS earlier_invoice_id
FROM receipt_invoice_link now
LEFT JOIN RERUN(receipt_invoice_link,
    purchase_docs := early_docs, ledger_lines := early_postings, stock_entries := early_entries) earlier USING (entry_id)
WHERE year(now.received_on) = 2026 AND now.invoice_id IS DISTINCT FROM earlier.invoice_id
