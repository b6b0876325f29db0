SELECT p.*, f.received_at AS loaded_at
FROM carrier_file_parse p JOIN landed_files f USING (file_id)
QUALIFY rank() OVER (PARTITION BY year, month, carrier, destination ORDER BY f.received_at DESC, file_id DESC) = 1
