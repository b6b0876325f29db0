WITH compared AS (
    SELECT entry_id, invoice_id, shipped_on, item, sum(shipped) AS shipped, sum(invoiced) AS invoiced
    FROM (
        SELECT s.*, item, abs(qty) AS shipped, 0 AS invoiced
        FROM shipment_invoice_link s JOIN stock_entry_lines USING (entry_id)
        UNION ALL
        SELECT s.*, item, 0, qty FROM shipment_invoice_link s JOIN expanded_invoice_lines USING (invoice_id))
    ANTI JOIN packaging_items USING (item)
    WHERE invoice_id IS NOT NULL AND item NOT IN ('', 'SPESEDITRASPORTO')
    GROUP BY ALL
), valued AS (
    SELECT entry_id, invoice_id, shipped_on,
           string_agg(c.item, ', ' ORDER BY c.item) FILTER (invoiced > 0 AND shipped = 0) AS original_items,
           string_agg(c.item, ', ' ORDER BY c.item) FILTER (shipped > 0 AND invoiced = 0) AS substitute_items,
           sum(shipped * coalesce(unit_cost, 0)) AS shipped_value,
           sum(invoiced * coalesce(unit_cost, 0)) AS invoiced_value
    FROM compared c
    LEFT JOIN wap_rollforward w ON w.item = c.item AND w.year = year(shipped_on) AND w.month = month(shipped_on)
    GROUP BY ALL
)
SELECT *, if(abs(shipped_value - invoiced_value) < 1e-7, 0, shipped_value - invoiced_value) AS delta
FROM valued
WHERE original_items IS NOT NULL AND substitute_items IS NOT NULL
