SELECT sale_doc_id, line_no, year, month, (sign * agent_commission)::DECIMAL(18, 2) AS amount
FROM sales_in_context
WHERE agent_commission <> 0
