WITH placed AS (
    SELECT *, (SELECT max(channel) FROM order_picks WHERE order_no = order_ref) AS own_channel,
           if(nation = 'ITALIA' OR nation IN ('FRANCIA', 'GERMANIA', 'SPAGNA', 'PORTOGALLO')
              AND count(*) OVER (PARTITION BY year, nation) >= 120, nation, 'ESTERO') AS own_area
    FROM priced_shipments
), medians AS (
    SELECT year, channel, area, weight_from, weight_to, count(*) AS shipments,
           median(total::DECIMAL(18, 3))::DECIMAL(18, 2) AS cost
    FROM (
        SELECT *, '*' AS channel, own_area AS area FROM placed WHERE own_area <> 'ESTERO'
        UNION ALL SELECT *, '*', 'ESTERO' FROM placed WHERE nation <> 'ITALIA'
        UNION ALL SELECT *, '*', '*' FROM placed
        UNION ALL SELECT *, own_channel, own_area FROM placed WHERE own_channel <> '*')
    GROUP BY ALL
), by_area AS (
    SELECT * FROM medians WHERE channel = '*' AND area <> '*' AND shipments >= 20
)
SELECT * FROM by_area
UNION ALL
SELECT m.* FROM medians m JOIN by_area a USING (year, area, weight_from)
WHERE m.channel <> '*' AND m.shipments >= 30 AND abs(m.cost - a.cost) > 0.15 * a.cost
UNION ALL
SELECT m.year, '*', '*', b.weight_from, b.weight_to,
       coalesce(max(m.shipments) FILTER (m.weight_from = b.weight_from), 0),
       arg_max(m.cost, m.weight_from) FILTER (m.shipments >= 5)
FROM weight_bands b JOIN medians m ON m.area = '*' AND m.weight_from <= b.weight_from
GROUP BY m.year, b.weight_from, b.weight_to
HAVING max(m.shipments) >= 5
