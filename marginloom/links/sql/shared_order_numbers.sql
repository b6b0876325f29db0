SELECT order_no, count(*) AS orders, count(invoice_id) AS invoiced_orders, min(order_id) AS first_order_id,
       max(order_id) AS last_order_id
FROM order_invoice_bridge
WHERE order_no IS NOT NULL
GROUP BY order_no
HAVING count(*) > 1
