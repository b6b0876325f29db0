SELECT *, coalesce((
    SELECT arg_min(party, line_no) FROM ledger_lines payable
    WHERE payable.journal_id = p.journal_id AND payable.account LIKE '0502%' AND trim(payable.party) <> ''), '')
    AS supplier
FROM net_postings p
WHERE account = '06021505'
