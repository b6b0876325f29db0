-- The rows of the five active components, with their registry code and level.
SELECT sale_doc_id, line_no, 'COSTO_VENDUTO' AS component, year, month, 1 AS level, amount FROM cogs_component
UNION ALL SELECT sale_doc_id, line_no, 'PROVVIGIONI', year, month, 2, amount FROM commission_component
UNION ALL SELECT sale_doc_id, line_no, 'CHANNEL_ENGINE', year, month, 2, amount FROM platform_fee_component
UNION ALL SELECT sale_doc_id, line_no, 'PROVVIGIONI_AGENTI', year, month, 2, amount FROM agent_commission_component
UNION ALL SELECT sale_doc_id, line_no, 'TRASPORTO', year, month, 3, amount FROM transport_component
