WITH stored AS {{best_songs}},
delivered AS (WITH staging_songs AS {{load_staging_songs}} SELECT * FROM {{best_songs}})
SELECT delivered.*,
       CASE WHEN stored.song_id IS NULL THEN 'inserted'
            WHEN delivered IS DISTINCT FROM stored THEN 'updated' ELSE 'kept' END AS outcome
FROM delivered LEFT JOIN stored ON delivered.song_id = stored.song_id
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN delivered USING (song_id)
