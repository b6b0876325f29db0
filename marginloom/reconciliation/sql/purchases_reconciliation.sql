WITH sides AS (
    SELECT year, if(role = 'ACQUISTO', 'GOODS', 'CHARGES') AS section,
           if(role = 'ACQUISTO', coalesce(supplier, ''), printf('%02d', month)) AS member, net AS ledger, 0 AS received
    FROM net_postings LEFT JOIN purchase_docs ON purchase_doc_id = if(ref_type = 27066402, ref_id, NULL)
    WHERE role IN ('ACQUISTO', 'ONERE_ACQUISTO')
    UNION ALL
    SELECT year, if(is_pure, 'GOODS', 'CHARGES'), if(is_pure, coalesce(party, ''), printf('%02d', month)), 0, euros
    FROM product_purchase_lines
), sums AS (
    SELECT year, section, member, sum(ledger)::DECIMAL(18, 2) AS ledger, sum(received)::DECIMAL(28, 8) AS received
    FROM (SELECT * FROM sides UNION ALL SELECT year, 'TOTAL', '', ledger, received FROM sides)
    GROUP BY ALL
)
SELECT *, (ledger - received)::DECIMAL(28, 8) AS difference FROM sums
WHERE section <> 'GOODS' OR abs(ledger) + abs(received) >= 0.005
