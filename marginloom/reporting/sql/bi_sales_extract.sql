WITH shipping AS (
    SELECT sale_doc_id, nullif(trim(carrier), '') AS carrier, nullif(upper(trim(ship_country)), '') AS ship_country,
           nullif(upper(trim(ship_province)), '') AS province
    FROM sale_doc_shipping
)
SELECT l.*, doc_date, quarter(doc_date)::INT AS quarter, week(doc_date)::INT AS week,
       CASE doc_type WHEN 3407876 THEN 'Accredito' WHEN 3407873 THEN 'Sostituzione' ELSE 'Fattura' END AS document_type,
       customer, store, c.category, coalesce(nullif(trim(c.category_notes), ''), c.category, '(n/d)') AS channel,
       if(c.category_notes IN ('BTOB tradizionale', 'Professionale', 'Intercompany'), 'BTOB', 'ONLINE') AS department,
       CASE WHEN customer = 'B2B0415' THEN 'RETAIL' WHEN department = 'BTOB' THEN 'TRADE' ELSE 'CONSUMER' END AS brand,
       coalesce(c.agent_name, c.agent, '(n/d)') AS agent, coalesce(type_name, i.item_type, '(n/d)') AS item_type,
       coalesce(line_name, i.product_line, '(n/d)') AS product_line, i.supplier, s.party_name AS supplier_name, carrier,
       ship_country, if(ship_country = 'IT', province, ship_country) AS ship_province,
       if(ship_country = 'IT', p.region, NULL) AS region,
       (if(doc_type = 3407876, -1, 1) * (monthly_material + duty + inbound_freight + logistics + packaging))
           ::DECIMAL(18, 2) AS cost_of_sales,
       (if(doc_type = 3407876, -1, 1) * (bonus + freight + commission + agent_commission))
           ::DECIMAL(18, 2) AS commercial_charges
FROM load_sales_lines l JOIN legacy_cost_split_refresh USING (sale_doc_id, line_no) JOIN sale_docs d USING (sale_doc_id)
LEFT JOIN shipping USING (sale_doc_id) LEFT JOIN provinces p USING (province) LEFT JOIN item_master i ON i.item = l.item
LEFT JOIN parties c ON c.party = d.customer AND c.party_type = 3211264
LEFT JOIN parties s ON s.party = i.supplier AND s.party_type = 3211265
