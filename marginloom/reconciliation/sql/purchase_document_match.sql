WITH receipts AS (
    SELECT r.*, coalesce(k.invoice_id, (
        SELECT min(origin_id) FROM cross_references
        WHERE derived_id = r.entry_id AND origin_type = 27066402 AND derived_type = 27066370)) AS doc_id
    FROM (SELECT year, coalesce(party, '') AS supplier, entry_id, sum(euros) AS received
          FROM product_purchase_lines WHERE is_pure GROUP BY ALL) r
    LEFT JOIN receipt_invoice_link k USING (entry_id)
), booked AS (
    SELECT year, coalesce(supplier, '') AS supplier, ref_id AS doc_id, sum(net)::DECIMAL(18, 2) AS ledger
    FROM net_postings JOIN purchase_docs ON purchase_doc_id = ref_id
    WHERE role = 'ACQUISTO' AND ref_type = 27066402
    GROUP BY ALL
), tied AS (
    SELECT year, supplier, doc_id, sum(received) AS received, count(*) AS receipts
    FROM receipts WHERE doc_id IS NOT NULL GROUP BY ALL
), matched AS (
    SELECT year, supplier, 'INVOICE' AS doc_kind, doc_id, coalesce(b.ledger, 0) AS ledger,
           coalesce(t.received, 0) AS received, coalesce(t.receipts, 0) AS receipts,
           CASE WHEN b.ledger IS NULL THEN 'OUT_OF_PERIOD'
                WHEN abs(b.ledger - coalesce(t.received, 0)) < 0.5 THEN 'MATCHED'
                WHEN coalesce(t.received, 0) < 0.5 THEN 'RECEIVED_ELSEWHERE' ELSE 'PARTIAL' END AS cause
    FROM booked b FULL JOIN tied t USING (year, supplier, doc_id)
    UNION ALL
    SELECT year, supplier, 'RECEIPT', entry_id, 0, received, 1, 'NOT_INVOICED' FROM receipts WHERE doc_id IS NULL
)
SELECT year, supplier, doc_kind, doc_id, ledger, received::DECIMAL(28, 8) AS received, receipts,
       (ledger - received)::DECIMAL(28, 8) AS difference, cause
FROM matched
