WITH ranked AS (
    SELECT year, item, sum(amount) AS value,
           row_number() OVER (PARTITION BY year ORDER BY abs(sum(amount)) DESC, item) AS place
    FROM product_cogs_lines
    GROUP BY year, item
), shown AS (
    SELECT year, if(place <= 300, item, '') AS item, sum(value)::DECIMAL(18, 2) AS value FROM ranked GROUP BY 1, 2
)
SELECT *, (row_number() OVER (PARTITION BY year ORDER BY value > 0, abs(value) DESC, item))::INT AS position
FROM shown
WHERE value <> 0
