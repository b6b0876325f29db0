SELECT sale_doc_id, line_no, year, month, (revenue * rate * 0.01)::DECIMAL(18, 2) AS amount
FROM sales_in_context JOIN flat_rates ON kind = 'PLATFORM' AND channel = rate_key
WHERE revenue <> 0 AND item_kind <> 'SERVIZIO' AND doc_date >= DATE '2022-04-01' AND NOT credits_price_only
  AND rate <> 0
