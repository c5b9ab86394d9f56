-- What plays_on_weekday returns, without the id.
SELECT f.* FROM {{facts}} f JOIN {{build_time}} t USING (start_time) WHERE t.weekday = '6'
