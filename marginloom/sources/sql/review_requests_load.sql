WITH objects AS (
    SELECT file_id, line_no, try_cast(line AS JSON) AS j FROM file_lines WHERE kind = 'requests'
)
SELECT (j ->> 'id')::BIGINT AS request_id, try_cast(j ->> 'at' AS TIMESTAMP) AS requested_at,
       j ->> 'action' AS action, coalesce(j ->> 'user', 'dashboard') AS user_name,
       coalesce((j ->> 'remove')::BOOLEAN, false) AS remove, j ->> 'item' AS item, (j ->> 'year')::INT AS year,
       (j ->> 'month')::INT AS month, j ->> 'state' AS state, j ->> 'note' AS note,
       (j ->> 'cost')::DECIMAL(18, 4) AS cost, (j ->> 'entry_id')::BIGINT AS entry_id,
       (j ->> 'invoice_id')::BIGINT AS invoice_id, j ->> 'choice' AS choice, (j ->> 'rule_id')::BIGINT AS rule_id,
       j ->> 'channel' AS channel, j ->> 'area' AS area, j ->> 'item_type' AS item_type,
       (j ->> 'rate')::DECIMAL(12, 4) AS rate, (j ->> 'recovery_pct')::DECIMAL(9, 4) AS recovery_pct,
       (j ->> 'valid_from')::DATE AS valid_from
FROM objects
WHERE json_type(j, 'id') IN ('BIGINT', 'UBIGINT') AND json_type(j, 'action') = 'VARCHAR' AND requested_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY file_id, line_no) = 1
