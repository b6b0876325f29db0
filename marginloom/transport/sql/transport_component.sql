SELECT sale_doc_id, line_no, year, month, tier,
       ((cents * share * 10 // sum(share) OVER (PARTITION BY sale_doc_id))::BIGINT * 0.001)::DECIMAL(18, 2) AS amount
FROM transport_shares
