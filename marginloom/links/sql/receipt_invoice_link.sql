WITH receipts AS (
    SELECT entry_id, posting_date AS received_on, sum(euros)::DECIMAL(28, 8) AS value
    FROM stock_entry_lines ANTI JOIN packaging_items USING (item)
    WHERE NOT cancelled AND movement_type = 2032533505 AND reason = 'KLACQ-OA'
    GROUP BY ALL
), candidates AS (
    SELECT r.entry_id, i.purchase_doc_id AS invoice_id, min(l.accrual_date) AS accrued_on
    FROM receipts r
    JOIN cross_references a ON a.derived_id = r.entry_id
    JOIN purchase_docs n ON n.purchase_doc_id = a.origin_id AND n.doc_type = 9830400
    JOIN cross_references b ON b.origin_id = a.origin_id AND b.derived_type = 27066402
    JOIN purchase_docs i ON i.purchase_doc_id = b.derived_id AND i.doc_type = 9830401
    JOIN ledger_lines l ON l.ref_id = b.derived_id AND l.ref_type = 27066402 AND l.account IN ('06011000', '06011002')
    WHERE year(l.accrual_date) >= year(r.received_on) - 1
    GROUP BY r.entry_id, r.received_on, i.purchase_doc_id
    HAVING abs(min(l.accrual_date) - r.received_on) <= 365
)
SELECT * FROM receipts LEFT JOIN candidates USING (entry_id)
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY accrued_on, invoice_id) = 1
