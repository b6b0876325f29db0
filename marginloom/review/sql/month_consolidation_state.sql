WITH closed AS (
    SELECT * FROM ordered_requests WHERE action = 'close_month'
    QUALIFY turn = max(turn) OVER (PARTITION BY year, month) AND NOT remove
)
SELECT year, month, if(turn IS NULL, 'IN_FORMAZIONE', 'CONSOLIDATO') AS state, user_name, requested_at AS decided_at
FROM costed_months LEFT JOIN closed USING (year, month)
