-- The document lines that name an item, each kit replaced by its direct components.
SELECT sale_doc_id AS invoice_id, trim(d.item) AS as_invoiced, coalesce(k.component, trim(d.item)) AS item,
       abs(coalesce(d.qty, 0)) * coalesce(k.qty, 1) AS qty
FROM sale_doc_details d LEFT JOIN kit_parts k ON k.kit = trim(d.item)
WHERE trim(d.item) <> ''
