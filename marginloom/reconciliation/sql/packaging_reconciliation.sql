WITH sums AS (
    SELECT year, supplier, coalesce(sum(net), 0)::DECIMAL(18, 2) AS ledger,
           coalesce(sum(net) FILTER (ref_type <> 27066402), 0)::DECIMAL(18, 2) AS direct,
           coalesce(sum(received), 0)::DECIMAL(28, 8) AS received
    FROM (SELECT * FROM packaging_booked UNION ALL BY NAME SELECT * FROM packaging_received)
    GROUP BY ALL
)
SELECT *, (ledger - received)::DECIMAL(28, 8) AS difference, (ledger - received - direct)::DECIMAL(28, 8) AS residual
FROM sums
