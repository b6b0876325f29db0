-- Every warehouse pick under its order's trimmed number.
SELECT order_no, p.estimate, p.picked_on, nullif(trim(p.channel), '') AS channel
FROM (SELECT trim(order_no) AS order_no, unnest(picks) AS p FROM sale_orders)
