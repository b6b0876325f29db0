-- One row per item, fiscal year and depot.
SELECT item, b.fiscal_year, b.depot, coalesce(b.opening_qty, 0) AS opening_qty, coalesce(b.book_qty, 0) AS book_qty,
       b.last_cost
FROM (SELECT item, unnest(balances) AS b FROM item_master)
