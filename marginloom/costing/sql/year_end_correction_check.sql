WITH stages (stage, corrected) AS (
    VALUES (0, []::INT[]), (1, [2025]), (2, [2025, 2026]), (3, [2026]), (4, [])
), corrections AS (
    SELECT stage, d.* FROM stages JOIN corrected_decembers d ON list_contains(corrected, d.year)
), histories AS (
    SELECT * FROM corrections
    UNION ALL BY NAME
    SELECT * FROM (SELECT stage, h.* FROM erp_cost_history h, stages)
    ANTI JOIN corrections USING (stage, item, year, month)
)
SELECT stage, year, count(*) AS history_rows, count(*) FILTER (h.closing_qty < 0) AS negative_rows,
       count(DISTINCT item) FILTER (h.closing_qty < 0) AS negative_items,
       count(*) FILTER (h.closing_qty IS DISTINCT FROM original.closing_qty) AS changed_rows,
       coalesce(sum(h.closing_qty) FILTER (month = 12), 0)::DECIMAL(18, 4) AS december_qty,
       coalesce(sum(h.closing_value) FILTER (month = 12), 0)::DECIMAL(18, 2) AS december_value
FROM histories h LEFT JOIN erp_cost_history original USING (item, year, month)
GROUP BY stage, year
