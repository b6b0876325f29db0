WITH rated AS (
    SELECT l.*, 'COLLECTION' AS component, 1.2 AS rate FROM sales_in_context l WHERE payment = 'CC'
    UNION ALL
    SELECT l.*, kind, rate
    FROM sales_in_context l JOIN flat_rates ON kind IN ('INSURANCE', 'INTEREST') AND channel = rate_key
    UNION ALL
    SELECT l.*, kind, rate
    FROM sales_in_context l JOIN flat_rates ON kind IN ('PACKAGING', 'LOGISTICS', 'BONUS') AND channel = store
)
SELECT sale_doc_id, line_no, component, year, month, (sign * taxable_amount * rate * 0.01)::DECIMAL(18, 2) AS amount
FROM rated
WHERE amount <> 0
  AND (item_kind <> 'SERVIZIO' OR component IN ('COLLECTION', 'BONUS'))
  AND NOT (component = 'PACKAGING' AND credits_price_only AND credit_group IS NOT NULL AND year >= 2026)
