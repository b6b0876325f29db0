-- The items that are packaging; all others are products.
SELECT item FROM item_master WHERE item_type IN ('997', '999')
