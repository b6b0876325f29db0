-- Each line's margins once for every dimension of the income statement.
SELECT m.*, l.customer, l.party_name, l.category, l.category_notes,
       unnest(['channel', 'department', 'customer', 'agent', 'item_type', 'product_line', 'month', 'document_type',
               'total']) AS dimension,
       coalesce(unnest([
           g.channel,
           if(l.category_notes IN ('BTOB tradizionale', 'Professionale', 'Intercompany'), 'BTOB', 'ONLINE'),
           coalesce(l.party_name, l.customer), coalesce(l.agent_name, l.agent), coalesce(l.type_name, l.item_type),
           coalesce(l.line_name, l.product_line), printf('%02d', m.month),
           CASE l.doc_type WHEN 3407876 THEN 'Accredito' WHEN 3407873 THEN 'Sostituzione gratuita'
                           WHEN 3407878 THEN 'Ricevuta' ELSE 'Fattura' END,
           '']), '(n/d)') AS member
FROM line_margins m
JOIN sales_in_context l USING (sale_doc_id, line_no)
JOIN document_weight_geography g USING (sale_doc_id)
