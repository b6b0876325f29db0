WITH booked AS (
    SELECT year, supplier, if(ref_type = 27066402 AND ref_id IS NOT NULL, 'INVOICE', 'DIRECT') AS doc_kind,
           if(ref_type = 27066402 AND ref_id IS NOT NULL, ref_id, journal_id) AS doc_id,
           sum(net)::DECIMAL(18, 2) AS ledger
    FROM packaging_booked
    GROUP BY ALL
), ties AS (
    SELECT DISTINCT r.*, i.doc_kind, i.doc_id
    FROM packaging_received r
    JOIN cross_references a ON a.derived_id = r.entry_id AND a.derived_type = 27066370
    JOIN cross_references b ON b.origin_id = a.origin_id AND b.derived_type = 27066402
    JOIN booked i ON i.doc_kind = 'INVOICE' AND i.doc_id = b.derived_id AND i.year = r.year AND i.supplier = r.supplier
), matched AS (
    SELECT year, supplier, doc_kind, doc_id, ledger, coalesce(sum(received), 0)::DECIMAL(28, 8) AS received
    FROM booked LEFT JOIN ties USING (year, supplier, doc_kind, doc_id)
    GROUP BY ALL
    UNION ALL
    SELECT year, supplier, 'RECEIPT', entry_id, 0, received
    FROM packaging_received ANTI JOIN ties USING (entry_id)
    WHERE abs(received) > 0.005
)
SELECT *, (ledger - received)::DECIMAL(28, 8) AS difference,
       CASE WHEN doc_kind = 'DIRECT' THEN 'DIRECT' WHEN doc_kind = 'RECEIPT' THEN 'NOT_INVOICED'
            WHEN abs(difference) < 0.01 THEN 'MATCHED' WHEN received = 0 THEN 'NO_RECEIPT' ELSE 'UNCODED_LINES'
       END AS cause
FROM matched
