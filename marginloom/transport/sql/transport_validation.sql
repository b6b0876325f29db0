SELECT m.year, m.month, t.*, u.*, l.ledger, (t.charged - l.ledger)::DECIMAL(18, 2) AS delta
FROM costed_months m,
LATERAL (
    SELECT coalesce(sum(amount), 0)::DECIMAL(18, 2) AS charged,
           coalesce(sum(amount) FILTER (tier < 3), 0)::DECIMAL(18, 2) AS estimated,
           count(DISTINCT sale_doc_id) FILTER (tier < 3) AS estimated_documents
    FROM transport_component x WHERE x.year = m.year AND x.month <= m.month) t,
LATERAL (
    SELECT coalesce(sum(total), 0)::DECIMAL(18, 2) AS unattributed, count(*) AS unattributed_rows
    FROM unattributed_shipments x WHERE x.year = m.year AND x.month BETWEEN 1 AND m.month) u,
LATERAL (
    SELECT coalesce(sum(net), 0)::DECIMAL(18, 2) AS ledger
    FROM ledger_account_totals x WHERE component = 'TRASPORTO' AND x.year = m.year AND x.month <= m.month) l
