-- The months of the costed years.
SELECT year(d)::INT AS year, month(d)::INT AS month, d::DATE AS first_day, last_day(d) AS last_day
FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) AS t(d)
