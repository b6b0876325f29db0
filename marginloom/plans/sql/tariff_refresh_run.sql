WITH derived AS (
    SELECT channel, area, weight_from::DECIMAL(10, 3) AS weight_from, weight_to::DECIMAL(10, 3) AS weight_to, cost,
           DATE '2026-01-01' AS valid_from
    FROM tariff_derivation WHERE year = 2026
), refreshed AS MATERIALIZED (
    SELECT * FROM tariff_load ANTI JOIN derived USING (valid_from) UNION ALL BY NAME SELECT * FROM derived
), margins AS (
    SELECT sale_doc_id, sum(earlier.mdc3)::DECIMAL(18, 2) AS mdc3_before, sum(now.mdc3)::DECIMAL(18, 2) AS mdc3_after
    FROM line_margins earlier JOIN RERUN(line_margins, tariff_load := refreshed) now USING (sale_doc_id, line_no)
    GROUP BY sale_doc_id
)
SELECT sale_doc_id, doc_date, earlier.cost AS estimate_before, now.cost AS estimate_after,
       now.valid_from, now.weight_from, now.weight_to, mdc3_before, mdc3_after
FROM margins
JOIN sale_docs USING (sale_doc_id)
LEFT JOIN weight_band_estimate earlier USING (sale_doc_id)
LEFT JOIN RERUN(weight_band_estimate, tariff_load := refreshed) now USING (sale_doc_id)
WHERE sale_doc_id NOT IN (SELECT sale_doc_id FROM document_transport_cost WHERE tier > 1)
