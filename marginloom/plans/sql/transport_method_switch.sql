SELECT sale_doc_id, line_no, m.year, m.month, mdc3 AS mdc3_before,
       (mdc3 + rounded.amount - exact.amount)::DECIMAL(18, 2) AS mdc3_after
FROM line_margins AS m
JOIN transport_component AS rounded USING (sale_doc_id, line_no)
JOIN transport_to_the_cent AS exact USING (sale_doc_id, line_no)
WHERE rounded.amount <> exact.amount
