SELECT * FROM monthly_stock_movements
JOIN (SELECT item, year, month, max(created_at) AS last_created_at FROM stock_entry_lines WHERE NOT cancelled
      GROUP BY ALL) USING (item, year, month)
