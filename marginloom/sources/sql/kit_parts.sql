-- The direct components of every kit, repeats included.
SELECT kit, trim(p.item) AS component, coalesce(p.qty, 0)::DECIMAL(38, 6) AS qty
FROM (SELECT item AS kit, unnest(components) AS p FROM item_master)
WHERE trim(p.item) <> ''
