SELECT m.year, m.month,
       coalesce(sum(value) FILTER (received_on <= last_day AND accrued_on IS NULL), 0)::DECIMAL(28, 8) AS not_invoiced,
       coalesce(sum(value) FILTER (received_on <= last_day AND year(accrued_on) < m.year), 0)::DECIMAL(28, 8)
           AS invoiced_before,
       coalesce(sum(value) FILTER (received_on <= last_day AND accrued_on > last_day), 0)::DECIMAL(28, 8)
           AS invoiced_after,
       coalesce(sum(value) FILTER (received_on > last_day AND year(accrued_on) = m.year AND accrued_on <= last_day), 0
       )::DECIMAL(28, 8) AS received_later,
       (SELECT coalesce(sum(net), 0)::DECIMAL(18, 2) FROM ledger_posting_worklist
        WHERE issue = 'NO_DOCUMENT' AND year(accrual_date) = m.year AND month(accrual_date) <= m.month
       ) AS without_document
FROM costed_months m LEFT JOIN receipt_invoice_link ON year(received_on) = m.year
GROUP BY m.year, m.month
