SELECT year, month, 'CHARGED' AS side,
       ['tier 1: weight-band tariff estimate', 'tier 2: picking estimate from the carrier''s price list',
        'tier 3: carrier bill'][tier] AS member,
       sum(amount)::DECIMAL(18, 2) AS amount
FROM transport_component
GROUP BY year, month, tier
UNION ALL
SELECT year, month, 'LEDGER', account, net FROM ledger_account_totals WHERE component = 'TRASPORTO'
