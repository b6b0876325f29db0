SELECT m.year, m.month,
       (SELECT coalesce(sum(amount), 0)::DECIMAL(18, 2) FROM product_cogs_lines c
        WHERE c.year = m.year AND c.month <= m.month) AS cogs,
       (SELECT coalesce(-sum(amount), 0)::DECIMAL(18, 2) FROM product_cogs_lines c
        WHERE c.year = m.year AND c.month <= m.month
          AND sale_doc_id::VARCHAR IN (SELECT order_no FROM orders_open_at_closes WHERE closing_date = m.last_day)
       ) AS fatt_nonsped,
       (SELECT coalesce(sum(delta), 0) FROM shipping_substitutions
        WHERE year(shipped_on) = m.year AND shipped_on <= m.last_day) AS sost_sped,
       uscita_prec, uscita_diff
FROM costed_months m,
LATERAL (
    SELECT coalesce(sum(value) FILTER (cause = 'INVOICED_BEFORE'), 0) AS uscita_prec,
           coalesce(sum(value) FILTER (cause = 'NOT_INVOICED'), 0) AS uscita_diff
    FROM shipment_cutoff_values WHERE year(shipped_on) = m.year AND shipped_on <= m.last_day)
