WITH decided AS (
    SELECT item, max(turn) FILTER (remove) AS removed_at, max(turn) FILTER (NOT remove AND cost IS NOT NULL) AS set_at,
           arg_max(cost, turn) FILTER (NOT remove) AS cost
    FROM ordered_requests
    WHERE action = 'override' AND item IS NOT NULL
    GROUP BY item
), surviving AS (
    SELECT item, opening_override AS o FROM item_master
    WHERE opening_override IS NOT NULL AND item NOT IN (SELECT item FROM decided WHERE removed_at IS NOT NULL)
), merged AS (
    SELECT item, o.qty, coalesce(cost, o.pure_cost) AS pure_cost, o.charge_cost,
           if(cost IS NULL, 'STORED', 'CERTIFICATO') AS source
    FROM surviving FULL JOIN (SELECT * FROM decided WHERE set_at > coalesce(removed_at, 0)) USING (item)
)
SELECT * FROM merged
UNION ALL
SELECT item, NULL, suggested::DECIMAL(18, 4), NULL, 'AUTO_SUGGERITO'
FROM opening_remediation_candidates ANTI JOIN merged USING (item)
WHERE bucket = 'SUGGESTED'
