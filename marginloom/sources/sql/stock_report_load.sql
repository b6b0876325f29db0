WITH fields AS (
    SELECT file_id, line_no, [trim(f) FOR f IN string_split(line, ';')] AS text
    FROM file_lines
    WHERE kind = 'stock_report' AND line_no > 1
), numbers AS (
    SELECT *, [
        coalesce(try_cast(CASE
            WHEN len(string_split(f, ',')) = 2 AND NOT contains(split_part(f, ',', 2), '.')
            THEN replace(replace(f, '.', ''), ',', '.') ELSE f END AS DECIMAL(18, 4)), 0)
        FOR f IN text] AS number
    FROM fields
    WHERE len(text) >= 9
)
SELECT file_id, line_no, text[1] AS item, text[2] AS description, number[3] AS qty, text[4] AS valuation,
       number[5] AS price, number[7] AS report_value, text[9] AS category
FROM numbers
