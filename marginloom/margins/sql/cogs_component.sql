SELECT sale_doc_id, line_no, year, month, (qty::DECIMAL(30, 4) * cost)::DECIMAL(18, 2) AS amount, cost_type
FROM sales_in_context JOIN certified_item_costs USING (item, year, month)
WHERE CASE doc_type WHEN 3407876 THEN trim(credit_group) IN ('A', 'I', 'C')
                    WHEN 3407873 THEN project_code <> '7' ELSE true END
