SELECT purchase_doc_id, left(coalesce(l.description, ''), 50) AS description, supplier, doc_no,
       sum(l.amount)::DECIMAL(18, 2) AS amount
FROM (SELECT *, unnest(doc_lines) AS l FROM purchase_docs)
WHERE coalesce(trim(l.item), '') = ''
  AND purchase_doc_id IN (SELECT ref_id FROM ledger_lines WHERE account = '06021505' AND ref_type = 27066402)
GROUP BY ALL
HAVING sum(l.amount) <> 0
