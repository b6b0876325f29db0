WITH tiers AS (
    SELECT invoice_id AS sale_doc_id, 3 AS tier, sum(total) AS cost
    FROM order_invoice_bridge JOIN carrier_invoice_load ON order_ref = order_no AND shipment_type = 'SPEDIZIONE'
    GROUP BY invoice_id
    UNION ALL
    SELECT invoice_id, 2, sum(estimate)
    FROM order_invoice_bridge
    JOIN (SELECT order_no, max(estimate) AS estimate FROM order_picks WHERE estimate > 0 GROUP BY ALL) USING (order_no)
    GROUP BY invoice_id
    UNION ALL
    SELECT sale_doc_id, 1, cost FROM weight_band_estimate
)
SELECT sale_doc_id, max(tier) AS tier, arg_max(cost, tier)::DECIMAL(18, 2) AS cost
FROM tiers JOIN document_weight_geography USING (sale_doc_id)
GROUP BY sale_doc_id
