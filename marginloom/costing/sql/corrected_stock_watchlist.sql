WITH corrected AS MATERIALIZED (
    SELECT * FROM corrected_decembers
    UNION ALL BY NAME SELECT * FROM erp_cost_history ANTI JOIN corrected_decembers USING (item, year, month)
)
SELECT * FROM RERUN(negative_stock_watchlist, erp_cost_history := corrected)
