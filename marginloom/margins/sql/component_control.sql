SELECT year, month, component, level, count(*) AS row_count, count(*) - count(amount) AS null_amounts,
       sum(amount)::DECIMAL(18, 2) AS total, min(amount) AS smallest, max(amount) AS largest
FROM active_component_amounts
GROUP BY ALL
