SELECT sale_doc_id, doc_date, sum(line_weight)::DECIMAL(18, 3) AS weight,
       CASE upper(trim(coalesce(country, '')))
           WHEN '' THEN 'ITALIA' WHEN 'IT' THEN 'ITALIA' WHEN 'FR' THEN 'FRANCIA' WHEN 'DE' THEN 'GERMANIA'
           WHEN 'ES' THEN 'SPAGNA' WHEN 'PT' THEN 'PORTOGALLO' WHEN 'AT' THEN 'AUSTRIA' WHEN 'BE' THEN 'BELGIO'
           WHEN 'CZ' THEN 'REPUBBLICA CECA' WHEN 'SK' THEN 'SLOVACCHIA' WHEN 'CH' THEN 'SVIZZERA'
           WHEN 'RO' THEN 'ROMANIA' WHEN 'NL' THEN 'PAESI BASSI' WHEN 'PL' THEN 'POLONIA' ELSE 'ESTERO'
       END AS country_name,
       CASE WHEN country_name = 'ITALIA' THEN 'ITALIA' ELSE 'ESTERO' END AS macro_area,
       coalesce(nullif(trim(category_notes), ''), category, '(n/d)') AS channel
FROM sales_in_context
GROUP BY sale_doc_id, doc_date, country, category, category_notes
