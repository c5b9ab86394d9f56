-- The fact table without its id.
SELECT * FROM {{songplay_pairs}}
WHERE start_time IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
  AND song_id IS NOT NULL AND artist_id IS NOT NULL
