SELECT g.sale_doc_id, t.cost, t.valid_from, t.weight_from, t.weight_to
FROM document_weight_geography g
JOIN tariff_load t ON t.channel IN (g.channel, '*') AND t.area IN (g.country_name, g.macro_area, '*')
    AND t.weight_from <= g.weight AND g.weight < t.weight_to AND t.valid_from <= g.doc_date
QUALIFY row_number() OVER (
    PARTITION BY g.sale_doc_id
    ORDER BY t.channel = '*', t.area <> g.country_name, t.area = '*', t.valid_from DESC, t.record_no) = 1
