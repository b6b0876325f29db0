WITH numbered AS (
    SELECT file_id, received_at, line, (row_number() OVER in_file - 1)::INT AS record_no,
           first(line) OVER in_file AS header
    FROM file_lines
    WHERE kind = 'tariff' AND NOT regexp_matches(line, '^\s*(#|$)')
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
), cells AS (
    SELECT file_id, received_at, record_no, lower(trim(unnest(string_split(header, sep)))) AS name,
           coalesce(trim(unnest(string_split(line, sep))), '') AS text
    FROM (SELECT *, regexp_extract(header, '[;\t,]') AS sep FROM numbered WHERE record_no > 0)
), numbers AS (
    SELECT *, try_cast(CASE
        WHEN text = '' THEN '0'
        WHEN contains(text, ',') THEN replace(replace(text, '.', ''), ',', '.')
        ELSE text END AS DECIMAL(28, 8)) AS number
    FROM cells
), records AS (
    SELECT file_id, received_at, record_no,
           coalesce(nullif(max(text) FILTER (name = 'canale'), ''), '*') AS channel,
           coalesce(nullif(max(text) FILTER (name = 'area'), ''), '*') AS area,
           (max(number) FILTER (name = 'peso_da_kg'))::DECIMAL(10, 3) AS weight_from,
           (max(number) FILTER (name = 'peso_a_kg'))::DECIMAL(10, 3) AS weight_to,
           (max(number) FILTER (name = 'costo_eur'))::DECIMAL(18, 2) AS cost,
           try_strptime(max(text) FILTER (name = 'valido_dal'), ['%Y-%m-%d', '%d/%m/%Y', '%Y%m%d'])::DATE AS valid_from,
           left(max(text) FILTER (name = 'note'), 200) AS note,
           list_has_all(list(name), ['canale', 'area', 'note']) AS has_text_columns
    FROM numbers
    GROUP BY ALL
), accepted AS (
    SELECT * FROM records
    QUALIFY bool_and(coalesce(has_text_columns AND weight_to > weight_from AND cost >= 0 AND valid_from IS NOT NULL,
                              false)) OVER (PARTITION BY file_id)
)
SELECT * EXCLUDE (received_at, has_text_columns) FROM accepted
QUALIFY rank() OVER (PARTITION BY valid_from ORDER BY received_at DESC, file_id DESC) = 1
