SELECT * FROM {{artist_rows}} WHERE artist_id IS NOT NULL
