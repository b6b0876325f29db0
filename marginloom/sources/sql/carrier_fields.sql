-- Every field of every carrier record under its normalised header. Record 0 is the header itself.
WITH numbered AS (
    SELECT file_id, line, (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INT AS record_no
    FROM file_lines
    WHERE kind = 'carrier' AND line <> ''
), separators AS (
    SELECT file_id, first(sep ORDER BY length(replace(line, sep, '')), preference) AS sep
    FROM numbered, (VALUES (';', 1), (chr(9), 2), (',', 3)) AS s(sep, preference)
    WHERE record_no = 0
    GROUP BY file_id
), cells AS (
    SELECT file_id, record_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(sep || line, sep || '("(?:[^"]|"")*"|[^' || sep || ']*)', 1) AS cells
        FROM numbered JOIN separators USING (file_id))
), texts AS (
    SELECT *, trim(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END) AS text FROM cells
)
SELECT v.file_id, v.record_no, nullif(v.text, '') AS text,
       trim(regexp_replace(regexp_replace(strip_accents(lower(h.text)), '[.''`]', '', 'g'), ' +', ' ', 'g')) AS name,
       try_cast(replace(regexp_replace(v.text, '[€ .\x{a0}]', '', 'g'), ',', '.') AS DECIMAL(28, 8)) AS number
FROM texts v JOIN texts h ON h.file_id = v.file_id AND h.place = v.place AND h.record_no = 0
