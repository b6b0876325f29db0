SELECT m.last_day AS closing_date, o.order_id, trim(o.order_no) AS order_no,
       if(o.fully_delivered = 'No', 'BACKLOG', 'SHIPPED_LATER') AS status,
       (o.ordered_qty - o.delivered_qty)::DECIMAL(18, 4) AS residual_qty
FROM sale_orders o
JOIN costed_months m ON o.order_date <= m.last_day AND (o.fully_delivered = 'No' OR o.shipped_on > m.last_day)
