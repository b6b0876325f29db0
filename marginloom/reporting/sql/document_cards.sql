WITH line_costs AS (
    SELECT sale_doc_id, line_no,
           list({'component': component, 'amount': amount} ORDER BY level, component) AS components
    FROM active_component_amounts
    GROUP BY ALL
)
SELECT sale_doc_id, doc_no, doc_type, doc_date, customer, party_name AS customer_name,
       list({'line_no': line_no, 'item': item, 'qty': qty, 'revenue': revenue, 'mdc1': mdc1, 'mdc2': mdc2,
             'mdc3': mdc3, 'components': coalesce(components, [])} ORDER BY line_no) AS doc_lines
FROM line_margins
JOIN sale_docs USING (sale_doc_id)
LEFT JOIN customer_records USING (customer)
LEFT JOIN line_costs USING (sale_doc_id, line_no)
GROUP BY ALL
