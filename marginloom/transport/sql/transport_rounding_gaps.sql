WITH per_document AS (
    SELECT sale_doc_id, rounded.year, rounded.month, rounded.tier, cost, sum(rounded.amount) - cost AS gap,
           count(*) FILTER (rounded.amount <> exact.amount) AS lines_off
    FROM transport_component AS rounded
    JOIN transport_to_the_cent AS exact USING (sale_doc_id, line_no)
    JOIN document_transport_cost USING (sale_doc_id)
    GROUP BY sale_doc_id, rounded.year, rounded.month, rounded.tier, cost
)
SELECT year, month, tier, count(*) AS documents, count(*) FILTER (gap <> 0) AS documents_off,
       sum(lines_off)::BIGINT AS lines_off, sum(cost)::DECIMAL(18, 2) AS cost, sum(gap)::DECIMAL(18, 2) AS net_gap,
       sum(abs(gap))::DECIMAL(18, 2) AS gross_gap, max(abs(gap))::DECIMAL(18, 2) AS largest_gap
FROM per_document
GROUP BY year, month, tier
