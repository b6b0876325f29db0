WITH headers AS (
    SELECT d.*, if(customer = 'B2B0415', customer, category) AS rate_key,
           coalesce(doc_type = 3407876 AND year(doc_date) >= 2026 AND credit_group NOT IN ('A', 'I', 'C'), false)
               AS unrefunded
    FROM sale_docs d LEFT JOIN parties ON party = customer AND party_type = 3211264
), in_force AS (
    SELECT sale_doc_id, kind, rate
    FROM headers JOIN rate_rules
      ON channel = if(kind IN ('PACKAGING', 'LOGISTICS', 'BONUS'), store, rate_key) AND valid_from <= doc_date
    WHERE area = '*' AND item_type = '*'
    QUALIFY row_number() OVER (PARTITION BY sale_doc_id, kind ORDER BY valid_from DESC, rule_id) = 1
), rates AS (
    SELECT sale_doc_id, map_from_entries(list((kind, rate))) AS rate FROM in_force GROUP BY ALL
), details AS (
    SELECT * REPLACE (nullif(trim(item), '') AS item), coalesce(taxable_amount, 0)::DECIMAL(24, 2) * 0.01 AS cent,
           trim(item) IS NOT DISTINCT FROM 'SPESEDITRASPORTO' AS is_freight,
           (coalesce(taxable_amount, 0) * 100)::HUGEINT AS cents
    FROM sale_doc_details
), lines AS (
    SELECT *, is_good IS FALSE AS service, service OR unrefunded AS waived,
           sum(if(is_freight, 0, cents)) OVER document AS base,
           cents * (sum(if(is_freight, cents, 0)) OVER document + (coalesce(shipping_charge, 0) * 100)::HUGEINT) AS part
    FROM details JOIN headers USING (sale_doc_id) LEFT JOIN rates USING (sale_doc_id)
    LEFT JOIN (SELECT item, is_good, item_type FROM item_master) USING (item)
    LEFT JOIN item_type_rates USING (item_type)
    WINDOW document AS (PARTITION BY sale_doc_id)
), costs AS (
    SELECT sale_doc_id, line_no, year(doc_date)::INT AS year, month(doc_date)::INT AS month, l.item,
           if(waived, 0, coalesce(cent * rate['COMMISSION'], legacy.commission)) AS commission,
           if(waived OR doc_date < '2022-04-01', 0, coalesce(cent * rate['PLATFORM'], legacy.platform)) AS platform_fee,
           coalesce(nullif(agent_commission, 0), legacy.agent) AS agent_commission,
           if(payment = 'CC', cent * 1.2, 0) AS collection_fee, if(service, 0, cent * rate['INSURANCE']) AS insurance,
           if(service, 0, cent * rate['INTEREST']) AS interest, if(waived, 0, cent * rate['PACKAGING']) AS packaging,
           if(service, 0, cent * rate['LOGISTICS']) AS logistics, cent * rate['BONUS'] AS bonus,
           if(doc_date < '2020-09-30', cent * duty, 0) AS duty,
           if(doc_date < '2020-09-30', cent * inbound_freight, 0) AS inbound_freight,
           cent * CASE WHEN waived OR customer = '135774' THEN 0 WHEN customer LIKE 'B2B%' THEN freight_b2b
                       WHEN upper(trim(country)) = 'IT' THEN freight_home ELSE freight_abroad END AS freight,
           if(is_freight OR base = 0, 0, sign(part) * sign(base) * ((2 * abs(part) + abs(base)) // (2 * abs(base))))
               ::DECIMAL(24, 0) * 0.01 AS recovered_freight,
           if(unrefunded, 0, qty::DECIMAL(24, 4) * standard_cost) AS standard_material,
           if(doc_type = 3407873 AND project_code = '7', 0, legacy.material) AS monthly_material
    FROM lines l
    LEFT JOIN standard_costs s ON s.item = l.item AND quarter_end = date_trunc('quarter', doc_date)::DATE - 1
)
SELECT sale_doc_id, line_no, year, month, item,
       round(coalesce(COLUMNS(* EXCLUDE (sale_doc_id, line_no, year, month, item)), 0), 2)::DECIMAL(18, 2) AS "\0"
FROM costs
