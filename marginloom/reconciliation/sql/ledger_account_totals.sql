SELECT account, year, month, if(role = 'COSTO', 'TRASPORTO', 'MATERIALE') AS component, role, count(*) AS line_count,
       sum(net)::DECIMAL(18, 2) AS net
FROM net_postings
WHERE role IS NOT NULL
GROUP BY ALL
