WITH edited_overrides AS MATERIALIZED (
    SELECT *, 2026 AS year FROM opening_overrides_merge
)
SELECT year, month, year = 2026 AS recertified,
       earlier.mdc1 AS mdc1_before, earlier.mdc2 AS mdc2_before, earlier.mdc3 AS mdc3_before,
       now.mdc1, now.mdc2, now.mdc3
FROM closed_month_status earlier
JOIN RERUN(closed_month_status, item_master_overrides := edited_overrides, rate_rules := edited_rate_rules) now
    USING (year, month)
