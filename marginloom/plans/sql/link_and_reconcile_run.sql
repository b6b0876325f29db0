WITH shipped AS (
    SELECT *, entry_id IN (SELECT entry_id FROM match_decisions_apply) AS proposed,
           entry_id IN (SELECT entry_id FROM match_decisions_apply WHERE state = 'CONFERMATO') AS confirmed
    FROM shipped_values
), gaps AS (
    SELECT year, month, sum(value) FILTER (term = 'uscita_diff') AS unbilled,
           sum(value) FILTER (term = 'non_giust') AS unexplained
    FROM cogs_bridge GROUP BY ALL
)
SELECT year, month, shipments, invoiced_shipments, proposed_shipments, confirmed_shipments, receipts, invoiced_receipts,
       unbilled + confirmed_value AS unbilled_before, unbilled AS unbilled_after,
       unexplained - confirmed_value AS unexplained_before, unexplained AS unexplained_after
FROM costed_months m JOIN gaps USING (year, month),
LATERAL (
    SELECT count(*) AS shipments, count(invoice_id) AS invoiced_shipments,
           count(*) FILTER (proposed) AS proposed_shipments, count(*) FILTER (confirmed) AS confirmed_shipments,
           coalesce(sum(value) FILTER (confirmed), 0) AS confirmed_value
    FROM shipped WHERE year(shipped_on) = m.year AND shipped_on <= m.last_day),
LATERAL (
    SELECT count(*) AS receipts, count(invoice_id) AS invoiced_receipts
    FROM receipt_invoice_link WHERE year(received_on) = m.year AND received_on <= m.last_day)
