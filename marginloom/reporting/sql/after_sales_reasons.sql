WITH labels (doc_type, code, label) AS (
    VALUES (3407873, '0', 'not stated'), (3407873, '1', 'damaged or broken'), (3407873, '2', 'defective'),
           (3407873, '6', 'damaged in the warehouse'), (3407873, '7', 'photo sample'),
           (3407873, 'C', 'document reissued'), (3407876, 'A', 'order cancelled'),
           (3407876, 'I', 'order cannot be fulfilled'), (3407876, 'C', 'document reissued'),
           (3407876, 'R', 'goods returned'), (3407876, 'RC', 'returned by the customer'),
           (3407876, 'DT', 'damaged in transit'), (3407876, 'DF', 'supplier''s defect'),
           (3407876, 'DL', 'damaged in the warehouse')
), coded AS (
    SELECT *, nullif(trim(if(doc_type = 3407876, credit_group, project_code)), '') AS code
    FROM load_sales_lines JOIN sale_docs USING (sale_doc_id) WHERE doc_type IN (3407873, 3407876)
)
SELECT year, month, if(doc_type = 3407876, 'Accredito', 'Sostituzione') AS document_type,
       coalesce(label, code, '(n/d)') AS reason, count(*) AS line_count, sum(qty)::DECIMAL(18, 4) AS qty,
       sum(revenue)::DECIMAL(18, 2) AS revenue
FROM coded LEFT JOIN labels USING (doc_type, code)
GROUP BY 1, 2, 3, 4
