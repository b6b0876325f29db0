SELECT section, member, count(*) AS row_count, count(*) FILTER (suspicious) AS suspicious_rows,
       sum(report_value)::DECIMAL(18, 4) AS report_value, sum(our_value) AS our_value,
       if(abs(sum(our_value) - sum(report_value)) < 1e-7, 0, sum(our_value) - sum(report_value)) AS delta
FROM (
    SELECT *, unnest(['source', 'valuation', 'total']) AS section, unnest([source, valuation, '']) AS member
    FROM inventory_valuation_report)
GROUP BY section, member
