WITH stored AS {{artists_by_key}},
delivered AS (WITH staging_songs AS {{load_staging_songs}} SELECT * FROM {{artists_by_key}}),
merged AS (
    SELECT artist_id, coalesce(nullif(d.name, ''), s.name) AS name,
           coalesce(nullif(d.location, ''), s.location) AS location,
           if(d.latitude + d.longitude IS NULL, s.latitude, d.latitude) AS latitude,
           if(d.latitude + d.longitude IS NULL, s.longitude, d.longitude) AS longitude
    FROM stored s JOIN delivered d USING (artist_id)
)
SELECT merged.*, if(merged IS DISTINCT FROM stored, 'updated', 'kept') AS outcome
FROM merged JOIN stored ON merged.artist_id = stored.artist_id
UNION ALL
SELECT *, 'inserted' FROM delivered ANTI JOIN stored USING (artist_id)
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN delivered USING (artist_id)
