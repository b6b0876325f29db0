SELECT year(doc_date)::INT AS year, macro_area, weight_from, weight_to, count(*) AS documents,
       sum(a.cost)::DECIMAL(18, 2) AS actual, sum(e.cost)::DECIMAL(18, 2) AS estimated,
       sum(abs(a.cost - e.cost))::DECIMAL(18, 2) AS absolute_error,
       count(*) FILTER (abs(a.cost - e.cost) <= 0.15 * a.cost) AS within_15_pct
FROM document_transport_cost a
JOIN weight_band_estimate e USING (sale_doc_id)
JOIN document_weight_geography USING (sale_doc_id)
WHERE a.tier = 3
GROUP BY ALL
