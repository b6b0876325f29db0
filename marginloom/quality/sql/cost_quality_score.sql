SELECT year, month, count(*) FILTER (level = 'VERDE') AS green, count(*) FILTER (level = 'GIALLO') AS yellow,
       count(*) FILTER (level = 'ROSSO') AS red, count(*) FILTER (level <> 'VERDE' AND state IS NULL) AS undecided,
       coalesce(sum(closing_value) FILTER (closing_qty > 0), 0) AS stock_value,
       coalesce(sum(closing_value) FILTER (
           closing_qty > 0 AND (level = 'VERDE' OR state IN ('CERTIFICATO', 'ACCETTATO_CON_NOTA'))), 0) AS sound_value,
       if(stock_value = 0, 100, 100 * sound_value / stock_value) AS quality_index
FROM cost_quality_flags
JOIN wap_rollforward USING (item, year, month)
LEFT JOIN cost_certification_stream USING (item, year, month)
GROUP BY year, month
