SELECT l.*, coalesce(value, 0) AS value
FROM shipment_invoice_link l LEFT JOIN (
    SELECT entry_id, sum(qty * unit_cost) AS value
    FROM stock_entry_lines JOIN wap_rollforward USING (item, year, month) ANTI JOIN packaging_items USING (item)
    GROUP BY entry_id) USING (entry_id)
