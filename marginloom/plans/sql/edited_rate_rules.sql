SELECT * FROM rate_rules WHERE kind <> 'COMMISSION'
UNION ALL BY NAME SELECT *, 'COMMISSION' AS kind FROM commission_rules_merge
