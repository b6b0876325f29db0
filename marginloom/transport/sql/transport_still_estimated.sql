WITH picked AS (
    SELECT invoice_id AS sale_doc_id, max(picked_on) AS picked_on
    FROM order_invoice_bridge JOIN order_picks USING (order_no)
    GROUP BY invoice_id
)
SELECT sale_doc_id, g.doc_date,
       CASE doc_type WHEN 3407878 THEN 'R' WHEN 3407876 THEN 'N' WHEN 3407873 THEN 'S' ELSE 'F' END AS doc_letter,
       channel, weight, tier, sum(amount)::DECIMAL(18, 2) AS amount, picked_on
FROM transport_component
JOIN document_weight_geography g USING (sale_doc_id)
JOIN sale_docs USING (sale_doc_id)
LEFT JOIN picked USING (sale_doc_id)
WHERE tier < 3
GROUP BY ALL
