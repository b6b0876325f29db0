WITH edits AS (
    SELECT * FROM ordered_requests WHERE action = 'rule' AND rule_id IS NOT NULL
    QUALIFY turn = max(turn) OVER (PARTITION BY rule_id)
)
SELECT rule_id, channel, area, item_type, rate, recovery_pct, valid_from
FROM rate_rules ANTI JOIN edits USING (rule_id)
WHERE kind = 'COMMISSION'
UNION ALL
SELECT rule_id, coalesce(nullif(trim(channel), ''), '*'), coalesce(nullif(trim(area), ''), '*'),
       coalesce(nullif(trim(item_type), ''), '*'), coalesce(rate, 0)::DECIMAL(12, 4),
       coalesce(recovery_pct, 0)::DECIMAL(9, 4), coalesce(valid_from, DATE '2020-01-01')
FROM edits
WHERE NOT remove
