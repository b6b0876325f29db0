SELECT item, year, month, state, coalesce(note, '') AS note, user_name, requested_at AS decided_at
FROM ordered_requests
WHERE action = 'certify' AND item IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND state IS NOT NULL
QUALIFY turn = max(turn) OVER (PARTITION BY item, year, month) AND state NOT IN ('', 'DA_CERTIFICARE')
