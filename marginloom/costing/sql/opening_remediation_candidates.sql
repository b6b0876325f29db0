WITH facts AS (
    SELECT item, opening_override.pure_cost IS NOT NULL AS overridden,
           coalesce((SELECT sum(opening_qty) FROM item_balances b WHERE b.item = i.item AND fiscal_year = 2026),
                    (SELECT sum(opening_qty) FROM item_bins b WHERE b.item = i.item AND fiscal_year = 2026)
           )::DECIMAL(18, 4) AS stock,
           (SELECT coalesce(arg_max(unit_cost, month), 0) FROM wap_rollforward w
            WHERE w.item = i.item AND year = 2025 AND unit_cost > 0) AS our_cost,
           (SELECT coalesce(arg_max(cost, year * 12 + month), 0) FROM erp_cost_history h
            WHERE h.item = i.item AND year < 2026 AND cost > 0) AS seed_cost,
           (SELECT max(last_cost) FROM item_balances b WHERE b.item = i.item AND fiscal_year IN (2025, 2026))
               AS last_cost,
           (SELECT cost FROM erp_cost_history h WHERE h.item = i.item AND year = 2025 AND month = 12) AS december_cost
    FROM item_master i
)
SELECT item, stock, our_cost, seed_cost,
       CASE WHEN our_cost = 0 THEN 'A'
            WHEN seed_cost > 0 AND abs(our_cost - seed_cost) / seed_cost > 0.15 + 1e-9 THEN 'B' END AS category,
       CASE WHEN our_cost > 0 THEN our_cost WHEN last_cost > 0 THEN last_cost ELSE coalesce(december_cost, 0) END
           AS suggested,
       CASE WHEN overridden THEN 'CERTIFIED' WHEN category = 'B' THEN 'DIVERGENT'
            WHEN suggested > 0 THEN 'SUGGESTED' ELSE 'TO_DEFINE' END AS bucket,
       stock * suggested AS impact
FROM facts
WHERE stock > 0 AND (category IS NOT NULL OR overridden)
