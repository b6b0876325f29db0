SELECT year, dimension, member, sum(revenue)::DECIMAL(18, 2) AS revenue,
       sum(revenue - mdc1)::DECIMAL(18, 2) AS material, sum(mdc1 - mdc2)::DECIMAL(18, 2) AS commercial,
       sum(mdc2 - mdc3)::DECIMAL(18, 2) AS transport, sum(mdc3)::DECIMAL(18, 2) AS margin,
       100 * sum(mdc3) / nullif(sum(revenue), 0) AS margin_pct, count(DISTINCT sale_doc_id) AS documents
FROM margins_by_member
GROUP BY ALL
