SELECT * FROM staging_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userid <> ''
