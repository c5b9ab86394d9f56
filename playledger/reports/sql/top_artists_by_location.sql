SELECT location,
       CAST(row_number() OVER (
           PARTITION BY location ORDER BY count(*) DESC, artist_id
       ) AS INTEGER) AS chart_position,
       artist_id, count(*) AS songplay_count,
       count(*) / sum(count(*)) OVER (PARTITION BY location) AS play_share
FROM {{facts}}
WHERE location <> ''
GROUP BY location, artist_id
QUALIFY chart_position <= 5
