-- Each line's claim on its document's transport cost. Shares are whole numbers, so that divisions are exact.
SELECT sale_doc_id, line_no, year, month, tier, (cost * 100)::HUGEINT AS cents,
       CASE WHEN sum(revenue) OVER doc <> 0 THEN (revenue * 100)::HUGEINT
            WHEN sum(line_weight) OVER doc <> 0 THEN (line_weight * 10000000000000)::HUGEINT ELSE 1 END AS share
FROM sales_in_context JOIN document_transport_cost USING (sale_doc_id)
WINDOW doc AS (PARTITION BY sale_doc_id)
