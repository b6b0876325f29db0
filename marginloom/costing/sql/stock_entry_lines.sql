-- Every line of every stock entry, with its value in euros. A missing item is empty.
SELECT * EXCLUDE (l), year(posting_date)::INT AS year, month(posting_date)::INT AS month,
       coalesce(trim(l.item), '') AS item, coalesce(l.qty, 0) AS qty, coalesce(l.amount, 0) AS amount, l.order_id,
       coalesce(l.amount, 0)::DECIMAL(30, 2)
           * CASE WHEN currency NOT IN ('', 'EUR') AND fixing > 0 THEN fixing ELSE 1 END AS euros,
       coalesce(l.qty, 0) <> 0 OR coalesce(reason = 'ACQ-VALD', false) AS is_pure
FROM (SELECT * EXCLUDE (entry_lines), unnest(entry_lines) AS l FROM stock_entries)
