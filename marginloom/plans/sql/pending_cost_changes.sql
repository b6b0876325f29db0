WITH on_time AS MATERIALIZED (FROM stock_entries WHERE created_at < last_day(posting_date) + 6)
SELECT item, year, month, coalesce(earlier.closing_qty, 0) AS qty_before, coalesce(now.closing_qty, 0) AS qty_after,
       earlier.unit_cost AS cost_before, now.unit_cost AS cost_after,
       coalesce(now.closing_value, 0) - coalesce(earlier.closing_value, 0) AS value_change
FROM RERUN(wap_rollforward, stock_entries := on_time) earlier FULL JOIN wap_rollforward now USING (item, year, month)
WHERE earlier.closing_qty IS DISTINCT FROM now.closing_qty OR abs(now.unit_cost - earlier.unit_cost) > 1e-7
