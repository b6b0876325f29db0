SELECT * FROM RERUN(line_margins, rate_rules := edited_rate_rules)
