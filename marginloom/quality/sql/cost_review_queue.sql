SELECT year, month, item, level, flags, closing_qty, closing_value, state, note
FROM cost_quality_flags
JOIN wap_rollforward USING (item, year, month)
LEFT JOIN cost_certification_stream USING (item, year, month)
WHERE level <> 'VERDE'
