WITH pairs AS (
    SELECT s.entry_id, d.sale_doc_id AS invoice_id, s.customer, abs(d.doc_date - s.shipped_on)::INT AS days_apart,
           (SELECT count(DISTINCT item)::INT FROM stock_entry_lines l
            WHERE l.entry_id = s.entry_id
              AND item IN (SELECT item FROM expanded_invoice_lines x WHERE x.invoice_id = d.sale_doc_id)
           ) AS common_items
    FROM shipment_invoice_link s
    JOIN sale_docs d ON d.customer = s.customer AND abs(d.doc_date - s.shipped_on) <= 90
    ANTI JOIN shipment_invoice_link claimed ON claimed.invoice_id = d.sale_doc_id
    WHERE s.mode = 'SOLO_ORDINE' AND s.order_no NOT LIKE '1300%'
      AND d.doc_type IN (3407874, 3407878) AND d.customer NOT IN ('GROUPFR', 'GROUPDE', 'GROUPES')
), kept AS (
    SELECT * FROM pairs QUALIFY common_items > 0 OR max(common_items) OVER (PARTITION BY entry_id) = 0
)
SELECT *, (count(*) OVER (PARTITION BY entry_id))::INT AS candidates FROM kept
