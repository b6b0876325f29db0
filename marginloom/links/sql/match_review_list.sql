WITH shipped AS (
    SELECT entry_id, list(DISTINCT item ORDER BY item) AS shipped FROM stock_entry_lines WHERE item <> '' GROUP BY ALL
), invoiced AS (
    SELECT invoice_id, list(DISTINCT as_invoiced ORDER BY as_invoiced) AS invoiced,
           list(DISTINCT item ORDER BY item) AS expanded
    FROM expanded_invoice_lines
    GROUP BY ALL
)
SELECT entry_id, invoice_id,
       (row_number() OVER (PARTITION BY entry_id ORDER BY days_apart, common_items DESC, invoice_id))::INT AS position,
       coalesce(array_to_string([if(list_contains(i.expanded, x), '✓ ' || x, x) FOR x IN s.shipped], ', '), '')
           AS shipped_items,
       coalesce(array_to_string(i.invoiced, ', '), '') AS invoiced_items,
       coalesce(array_to_string([if(list_contains(s.shipped, x), '✓ ' || x, x) FOR x IN i.expanded], ', '), '')
           AS expanded_items
FROM reverse_match_proposals LEFT JOIN shipped s USING (entry_id) LEFT JOIN invoiced i USING (invoice_id)
