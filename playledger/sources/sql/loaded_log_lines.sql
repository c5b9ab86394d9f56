SELECT file_path, cells['artist'] AS artist, cells['auth'] AS auth,
       cells['firstname'] AS firstname, cells['gender'] AS gender,
       cells['iteminsession'] AS iteminsession, cells['lastname'] AS lastname,
       TRY_CAST(cells['length'] AS DOUBLE) AS length, cells['level'] AS level,
       cells['location'] AS location, cells['method'] AS method, cells['page'] AS page,
       TRY_CAST(cells['registration'] AS BIGINT) AS registration,
       TRY_CAST(cells['sessionid'] AS BIGINT) AS sessionid, cells['song'] AS song,
       TRY_CAST(cells['status'] AS BIGINT) AS status,
       epoch_ms(TRY_CAST(cells['ts'] AS BIGINT)) AS ts,
       cells['useragent'] AS useragent, cells['userid'] AS userid
FROM {{checked_records}}
WHERE source = 'log' AND reason IS NULL
