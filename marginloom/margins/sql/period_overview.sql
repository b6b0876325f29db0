SELECT year, month, count(*) AS line_count, sum(revenue)::DECIMAL(18, 2) AS revenue,
       sum(mdc1)::DECIMAL(18, 2) AS mdc1, sum(mdc2)::DECIMAL(18, 2) AS mdc2, sum(mdc3)::DECIMAL(18, 2) AS mdc3
FROM line_margins
GROUP BY ALL
