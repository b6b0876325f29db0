-- One row per item, fiscal year and counted bin.
SELECT item, b.fiscal_year, coalesce(b.opening_qty, 0) AS opening_qty
FROM (SELECT item, unnest(bins) AS b FROM item_master)
