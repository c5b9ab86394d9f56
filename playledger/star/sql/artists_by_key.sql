SELECT * FROM {{artist_rows}}
WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY artist_id
    ORDER BY latitude + longitude IS NULL, name DESC, location DESC, latitude DESC, longitude DESC
) = 1
