SELECT weight_from, lead(weight_from) OVER (ORDER BY weight_from) AS weight_to
FROM unnest([0, 1, 2, 5, 10, 20, 30, 50, 100, 200, 300, 400, 500, 600, 700, 800, 900, 1000, 1500, 2000, 2500, 3000,
             99999]) AS bounds(weight_from)
QUALIFY weight_to IS NOT NULL
