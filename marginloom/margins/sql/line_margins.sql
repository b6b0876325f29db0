WITH costs AS (
    SELECT sale_doc_id, line_no, sum(amount) FILTER (level = 1) AS first, sum(amount) FILTER (level <= 2) AS second,
           sum(amount) AS third
    FROM active_component_amounts
    GROUP BY ALL
)
SELECT l.*, (revenue - coalesce(c.first, 0))::DECIMAL(18, 2) AS mdc1,
       (revenue - coalesce(c.second, 0))::DECIMAL(18, 2) AS mdc2,
       (revenue - coalesce(c.third, 0))::DECIMAL(18, 2) AS mdc3,
       (if(revenue = 0, 0, (mdc1 * 100)::HUGEINT * 100000 // (revenue * 100)::HUGEINT)::BIGINT * 0.00001
       )::DECIMAL(18, 4) AS mdc1_pct
FROM load_sales_lines l LEFT JOIN costs c USING (sale_doc_id, line_no)
