SELECT item, trim(supplier) AS supplier,
       max(p.price * (1 - coalesce(p.discount1, 0) / 100) * (1 - coalesce(p.discount2, 0) / 100)
           / CASE WHEN coalesce(trim(p.currency), '') IN ('', 'EUR') THEN 1 ELSE fx.rate END) AS price_eur
FROM (SELECT item, supplier, unnest(price_lists) AS p FROM item_master)
LEFT JOIN fx_rates_load fx ON fx.currency = trim(p.currency) AND fx.is_current AND fx.rate > 0
WHERE p.price > 0 AND trim(p.supplier) = trim(supplier) AND trim(supplier) <> ''
GROUP BY ALL
