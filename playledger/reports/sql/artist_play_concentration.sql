SELECT artist_id, row_number() OVER w AS chart_position, count(*) AS songplay_count,
       count(*) / sum(count(*)) OVER () AS play_share,
       sum(count(*)) OVER w / sum(count(*)) OVER () AS running_share
FROM {{facts}}
GROUP BY artist_id
WINDOW w AS (ORDER BY count(*) DESC, artist_id)
