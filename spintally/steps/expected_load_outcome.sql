SELECT count(*) FILTER (track_genre <> '') AS loaded, count(*) FILTER (track_genre = '') AS failed,
       CASE WHEN count(*) = 0 THEN 'SUCCESS_NO_DATA'
            WHEN failed = 0 THEN 'SUCCESS'
            WHEN loaded = 0 THEN 'FAILED'
            ELSE 'PARTIAL_SUCCESS' END AS status
FROM genre_totals
