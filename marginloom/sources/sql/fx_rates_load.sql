-- SQL has no XML parser, so a file counts as well-formed here when its envelope is closed.
WITH tags AS (
    SELECT file_id, received_at, rate_date, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place
    FROM (
        SELECT *, try_cast(regexp_extract(body, '<Cube time=.([0-9-]+).', 1) AS DATE) AS rate_date,
               regexp_extract_all(body, '<Cube currency=[^>]*>') AS tags
        FROM landed_files
        WHERE kind = 'fx' AND regexp_matches(body, '</(\w+:)?Envelope>\s*$'))
), latest AS (
    SELECT rate_date, regexp_extract(tag, 'currency=.(\w+)', 1) AS currency,
           try_cast(regexp_extract(tag, 'rate=.(-?[0-9.]+)', 1) AS DECIMAL(18, 6)) AS rate, file_id
    FROM tags
    WHERE rate_date IS NOT NULL AND rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rate_date, currency ORDER BY received_at DESC, file_id DESC, place DESC) = 1
)
SELECT *, rate_date = max(rate_date) OVER (PARTITION BY currency) AS is_current FROM latest
