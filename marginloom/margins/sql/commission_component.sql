WITH ruled AS (
    SELECT l.sale_doc_id, l.line_no, l.year, l.month, l.revenue, r.rule_id, r.rate,
           if(l.credits_price_only, r.recovery_pct, 100) AS share
    FROM sales_in_context l
    JOIN document_weight_geography g USING (sale_doc_id)
    JOIN rate_rules r ON r.kind = 'COMMISSION' AND r.valid_from <= l.doc_date AND r.channel IN (l.rate_key, '*')
        AND r.area IN (g.country_name, g.macro_area, '*') AND r.item_type IN (l.item_type, '*')
    WHERE l.revenue <> 0 AND l.item_kind <> 'SERVIZIO'
    QUALIFY row_number() OVER (
        PARTITION BY l.sale_doc_id, l.line_no
        ORDER BY r.channel = '*', r.area <> g.country_name, r.area = '*', r.item_type = '*', r.valid_from DESC,
                 r.rule_id) = 1
)
SELECT sale_doc_id, line_no, year, month, rule_id,
       (revenue::DECIMAL(30, 2) * rate * share * 0.0001)::DECIMAL(18, 2) AS amount
FROM ruled
WHERE rate <> 0 AND share <> 0
