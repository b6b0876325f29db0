SELECT year, dimension, member, customer, coalesce(party_name, customer) AS customer_name, trim(category) AS category,
       trim(category_notes) AS category_notes, sum(revenue)::DECIMAL(18, 2) AS revenue,
       sum(revenue - mdc1)::DECIMAL(18, 2) AS material, sum(mdc1 - mdc2)::DECIMAL(18, 2) AS commercial,
       sum(mdc2 - mdc3)::DECIMAL(18, 2) AS transport, sum(mdc3)::DECIMAL(18, 2) AS margin,
       count(DISTINCT sale_doc_id) AS documents
FROM margins_by_member
WHERE dimension IN ('channel', 'product_line')
GROUP BY ALL
