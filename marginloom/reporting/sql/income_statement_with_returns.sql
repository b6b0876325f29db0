WITH returned AS (
    SELECT item, year, month, qty AS restocked, -qty AS missing
    FROM stock_entry_lines ANTI JOIN packaging_items USING (item)
    WHERE NOT cancelled AND movement_type = 2032533509
    UNION ALL
    SELECT trim(item), year(doc_date), month(doc_date), 0, abs(qty)
    FROM sale_docs JOIN sale_doc_details USING (sale_doc_id)
    WHERE doc_type = 3407877
), valued AS (
    SELECT year, month, sum(restocked * w.unit_cost) AS restocked, sum(missing::DECIMAL(30, 4) * c.cost) AS missing
    FROM returned
    LEFT JOIN wap_rollforward w USING (item, year, month)
    LEFT JOIN certified_item_costs c USING (item, year, month)
    GROUP BY ALL
)
SELECT year, month, member AS document_type, sum(revenue)::DECIMAL(18, 2) AS revenue,
       sum(revenue - mdc1)::DOUBLE AS material, sum(mdc1 - mdc2)::DECIMAL(18, 2) AS commercial,
       sum(mdc2 - mdc3)::DECIMAL(18, 2) AS transport, count(DISTINCT sale_doc_id) AS documents,
       NULL::DECIMAL(18, 2) AS non_conforming
FROM margins_by_member
WHERE dimension = 'document_type'
GROUP BY year, month, member
UNION ALL
SELECT m.year, m.month, 'Resi da clienti', 0, -coalesce(restocked, 0), 0, 0,
       (SELECT count(*) FROM sale_docs
        WHERE doc_type = 3407877 AND year(doc_date) = m.year AND month(doc_date) = m.month),
       coalesce(missing, 0)::DECIMAL(18, 2)
FROM (SELECT DISTINCT year, month FROM load_sales_lines) m LEFT JOIN valued USING (year, month)
