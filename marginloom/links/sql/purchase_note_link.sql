WITH candidates AS (
    SELECT origin_id, purchase_doc_id AS invoice_id, doc_date AS invoice_date
    FROM cross_references JOIN purchase_docs ON purchase_doc_id = derived_id AND doc_type = 9830401
)
SELECT purchase_doc_id AS note_id, doc_date AS note_date, invoice_id, invoice_date,
       if(invoice_id IS NULL, 'NESSUNA', 'DIRETTO') AS mode
FROM purchase_docs LEFT JOIN candidates ON origin_id = purchase_doc_id
WHERE doc_type = 9830400
QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY abs(invoice_date - doc_date), invoice_date, invoice_id) = 1
