WITH places AS (
    SELECT artist_id, artist_latitude AS lat,
           CASE WHEN abs(artist_latitude) = 90 THEN 0
                WHEN artist_longitude = -180 THEN 180 ELSE artist_longitude END AS lon
    FROM staging_songs
    WHERE artist_id IS NOT NULL AND abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY artist_latitude DESC, artist_longitude DESC
    ) = 1
),
distances AS (
    SELECT a.artist_id, b.artist_id AS other_id,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
           ))) AS km
    FROM places a JOIN places b ON a.artist_id <> b.artist_id AND abs(a.lat - b.lat) < 0.1
)
SELECT artist_id, count(km) AS neighbour_count,
       first(other_id ORDER BY km, other_id) AS nearest_artist_id, min(km) AS nearest_km
FROM places LEFT JOIN (SELECT * FROM distances WHERE km <= 10) USING (artist_id)
GROUP BY artist_id
