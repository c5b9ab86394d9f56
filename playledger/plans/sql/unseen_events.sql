-- The distinct delivered events that staging lacks.
SELECT DISTINCT * FROM {{load_staging_events}} d
WHERE NOT EXISTS (
    SELECT 1 FROM staging_events s
    WHERE s.userid IS NOT DISTINCT FROM d.userid
      AND s.sessionid IS NOT DISTINCT FROM d.sessionid
      AND s.iteminsession IS NOT DISTINCT FROM d.iteminsession
      AND s.ts IS NOT DISTINCT FROM d.ts
)
