-- A line's exact part of the cost's size is product / whole cents. It gets the floor of that, and the lines with the
-- largest remainders get the cents that are left.
WITH parts AS (
    SELECT *, abs(sum(share) OVER doc) AS whole, abs(cents) * share * sign(sum(share) OVER doc) AS product
    FROM transport_shares
    WINDOW doc AS (PARTITION BY sale_doc_id)
), cut AS (
    SELECT *, (product % whole + whole) % whole AS remainder, (product - remainder) // whole AS whole_cents FROM parts
)
SELECT sale_doc_id, line_no, year, month, tier,
       ((sign(cents) * (whole_cents + (
            row_number() OVER (PARTITION BY sale_doc_id ORDER BY remainder DESC, line_no)
            <= abs(cents) - sum(whole_cents) OVER (PARTITION BY sale_doc_id))::INT
       ))::BIGINT * 0.01)::DECIMAL(18, 2) AS amount
FROM cut
