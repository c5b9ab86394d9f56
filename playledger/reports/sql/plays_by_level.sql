SELECT level, count(*) AS songplay_count FROM {{facts}} GROUP BY level
