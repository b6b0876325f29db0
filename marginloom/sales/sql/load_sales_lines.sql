WITH kept_docs AS (
    SELECT d.*, CASE WHEN doc_type = 3407876 THEN -1 ELSE 1 END AS sign
    FROM sale_docs d LEFT JOIN customer_records c USING (customer)
    WHERE d.customer NOT IN ('GROUPFR', 'GROUPDE', 'GROUPES') AND CASE
        WHEN doc_type IN (3407874, 3407875, 3407878)
            THEN tax_journal <> 'VENAUTO' AND project_code NOT IN ('3', '4', '5')
        WHEN doc_type = 3407876 THEN tax_journal <> 'VENAUTO'
        WHEN doc_type = 3407873 AND d.customer NOT IN ('149449', '24209')
            THEN CASE WHEN c.category = 'BTOB' THEN reason LIKE 'KLSOST%' ELSE project_code NOT IN ('3', '4', '5') END
        END
), in_cents AS (
    SELECT d.*, l.line_no, trim(l.item) AS item, coalesce(l.qty, 0) AS qty,
           (coalesce(l.taxable_amount, 0) * 100)::HUGEINT AS amount,
           trim(l.item) = 'SPESEDITRASPORTO' AND doc_type <> 3407873 AS is_freight
    FROM kept_docs d JOIN sale_doc_details l USING (sale_doc_id)
    WHERE trim(l.item) <> ''
), shared AS (
    SELECT *, sum(amount) FILTER (NOT is_freight) OVER doc AS base,
           coalesce(sum(amount) FILTER (is_freight) OVER doc, 0) + (coalesce(shipping_charge, 0) * 100)::HUGEINT
               AS freight
    FROM in_cents
    WINDOW doc AS (PARTITION BY sale_doc_id)
)
SELECT sale_doc_id, line_no, year(doc_date)::INT AS year, month(doc_date)::INT AS month, item,
       CASE WHEN is_good THEN 'MERCE' WHEN NOT is_good THEN 'SERVIZIO' ELSE 'ALTRO' END AS item_kind,
       (sign * qty)::DECIMAL(18, 4) AS qty,
       ((sign * CASE
           WHEN doc_type = 3407873 THEN 0
           WHEN base = 0 THEN amount * 10
           ELSE amount * (base + freight) * 10 // base END)::BIGINT * 0.001)::DECIMAL(18, 2) AS revenue
FROM shared LEFT JOIN item_master USING (item)
WHERE NOT is_freight
