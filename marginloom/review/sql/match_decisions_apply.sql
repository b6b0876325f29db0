WITH decisions AS (
    SELECT * FROM ordered_requests WHERE action = 'match' QUALIFY turn = max(turn) OVER (PARTITION BY entry_id)
)
SELECT entry_id, p.invoice_id,
       CASE choice WHEN 'confirm' THEN if(p.invoice_id = d.invoice_id, 'CONFERMATO', 'SCARTATO')
                   WHEN 'reject' THEN 'RIFIUTATO' ELSE 'PROPOSTO' END AS state
FROM reverse_match_proposals p LEFT JOIN decisions d USING (entry_id)
