SELECT * FROM stock_entry_lines
WHERE NOT cancelled AND movement_type = 2032533505
  AND item IN (SELECT item FROM item_master EXCEPT SELECT item FROM packaging_items)
