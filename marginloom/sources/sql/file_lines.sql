-- Every line of every received file, numbered from 1.
SELECT file_id, kind, received_at, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
FROM (SELECT *, regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n') AS lines FROM landed_files)
