SELECT item, description FROM item_master
WHERE item ILIKE '%Rovere%' OR description ILIKE '%Rovere%'
ORDER BY item
LIMIT 25
