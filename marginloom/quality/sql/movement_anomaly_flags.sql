WITH judged AS (
    SELECT item, year, month,
           (movement_type = 2032533505 AND currency NOT IN ('', 'EUR') AND coalesce(fixing, 0) = 0) IS TRUE
               AS unconverted,
           (movement_type IN (2032533507, 2032533508) AND reason NOT IN (
               'CAR-AMA', 'KLRI-P-A', 'RI-POS', 'KLRI-N-A', 'RI-NEG', 'KLR-FORA', 'KL-TRASF', 'MOV-DEP', 'KRETASS+',
               'KRETASS-')) IS TRUE AS unmapped
    FROM stock_entry_lines
    WHERE item <> ''
)
SELECT item, year, month, bool_or(unconverted) AS unconverted, bool_or(unmapped) AS unmapped
FROM judged
WHERE unconverted OR unmapped
GROUP BY ALL
