SELECT * FROM {{facts}}
WHERE start_time >= TIMESTAMP '2024-12-24 18:00:00' AND start_time < TIMESTAMP '2025-01-02 06:00:00'
