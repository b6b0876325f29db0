SELECT order_id, trim(o.order_no) AS order_no, route, invoice_id, invoice_date,
       CASE WHEN invoice_id IS NULL THEN 'SENZA_DOC'
            WHEN regexp_matches(trim(o.order_no), '^[0-9][0-9]/[0-9]') THEN 'B2B_DDT'
            WHEN NOT regexp_matches(trim(o.order_no), '[^0-9]') THEN 'B2C' ELSE 'AMAZON' END AS mode
FROM sale_orders o LEFT JOIN order_invoice_candidates USING (order_id)
WHERE year(order_date) >= 2024
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY route, invoice_date, invoice_id) = 1
