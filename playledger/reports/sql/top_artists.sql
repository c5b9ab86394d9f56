SELECT name AS artist_name, count(*) AS songplay_count
FROM {{facts}} JOIN {{artist_rows}} USING (artist_id)
GROUP BY artist_id, name
ORDER BY songplay_count DESC
