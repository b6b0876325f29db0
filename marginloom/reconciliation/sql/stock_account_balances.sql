-- The branches' balance records on the stock accounts, as debit less credit.
SELECT f[1] AS account, try_cast(f[2] AS INT) AS year, try_cast(f[3] AS INT) AS balance_type,
       try_cast(f[4] AS INT) AS month,
       try_cast(if(f[5] = '', '0', f[5]) AS DECIMAL(18, 2)) - try_cast(if(f[6] = '', '0', f[6]) AS DECIMAL(18, 2))
           AS balance
FROM (SELECT string_split(line, ';') AS f FROM file_lines WHERE kind = 'balances' AND line_no > 1)
WHERE f[1] IN ('00041000', '00041100', '00041200', '00041300')
