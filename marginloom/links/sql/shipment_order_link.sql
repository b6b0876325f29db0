WITH candidates AS (
    SELECT entry_id, route, order_id, trim(o.order_no) AS order_no, o.reason AS order_reason
    FROM (
        SELECT derived_id AS entry_id, 1 AS route, origin_id AS order_id FROM cross_references
        UNION SELECT entry_id, 2, order_id FROM stock_entry_lines WHERE order_id <> 0)
    JOIN stock_entries e USING (entry_id)
    JOIN sale_orders o USING (order_id)
    WHERE o.customer = e.party AND abs(o.order_date - e.posting_date) <= 180
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY route, abs(o.order_date - e.posting_date), order_id) = 1
)
SELECT entry_id, party AS customer, posting_date AS shipped_on, route, order_id, order_no, order_reason
FROM stock_entries LEFT JOIN candidates USING (entry_id)
WHERE movement_type = 2032533506 AND party <> '70209'
