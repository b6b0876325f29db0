-- Every record of the carrier files that have the mandatory columns, typed.
SELECT file_id, record_no,
       try_cast(max(text) FILTER (name = 'anno') AS INT) AS year,
       try_cast(max(text) FILTER (name = 'mese') AS INT) AS month,
       max(text) FILTER (name = 'trasportatore') AS carrier,
       max(text) FILTER (name = 'destino') AS destination,
       try_strptime(max(text) FILTER (name = 'data spedizione'), ['%d/%m/%Y', '%Y-%m-%d'])::DATE AS shipped_on,
       upper(max(text) FILTER (name = 'tipo spedizione')) AS shipment_type,
       upper(max(text) FILTER (name = 'categoria cliente')) AS customer_category,
       max(text) FILTER (name = 'n rif cliente') AS order_ref,
       left(max(text) FILTER (name = 'destinatario'), 160) AS recipient,
       left(max(text) FILTER (name = 'prov destinatario'), 20) AS province,
       left(max(text) FILTER (name = 'regione dest'), 60) AS region,
       left(max(text) FILTER (name = 'nazione'), 60) AS nation,
       (max(number) FILTER (name = 'n colli'))::INT AS parcels,
       (max(number) FILTER (name = 'peso'))::DECIMAL(18, 3) AS weight,
       (max(number) FILTER (name = 'volume'))::DECIMAL(18, 3) AS volume,
       (max(number) FILTER (name = 'nolo'))::DECIMAL(18, 2) AS freight,
       (max(number) FILTER (name = 'spese accessorie'))::DECIMAL(18, 2) AS extras,
       (max(number) FILTER (name = 'totale'))::DECIMAL(18, 2) AS total
FROM carrier_fields
WHERE file_id IN (
    SELECT file_id FROM carrier_fields WHERE name IN ('anno', 'mese', 'totale')
    GROUP BY file_id HAVING count(DISTINCT name) = 3)
GROUP BY file_id, record_no
