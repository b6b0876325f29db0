SELECT c.item, if(action = 'UPDATE', 'RESTORED', 'REMOVED') AS action, new_qty AS corrected_qty,
       new_value AS corrected_value, closing_qty AS restored_qty, closing_value AS restored_value,
       (SELECT count(*) FROM erp_cost_history l WHERE l.item = c.item AND l.year > 2025) AS later_rows
FROM year_end_correction_apply c LEFT JOIN erp_cost_history h ON h.item = c.item AND h.year = 2025 AND h.month = 12
WHERE scope = 'ALL'
