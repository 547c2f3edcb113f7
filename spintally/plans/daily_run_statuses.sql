WITH sizes AS (
    SELECT (SELECT count(DISTINCT (user_id, track_id, listen_time)) FROM streams) AS deduplicated,
           (SELECT count(*) FROM distinct_plays) AS complete,
           (SELECT count(*) FROM matched_plays) AS matched,
           (SELECT count(*) FROM valid_plays) AS valid,
           (SELECT count(*) FROM kept_users) - (SELECT count(*) FROM usable_users) AS bad_users,
           (SELECT count(*) FROM kept_songs) - (SELECT count(*) FROM usable_songs) AS bad_songs,
           (SELECT count(*) FROM genre_totals WHERE track_genre <> '') AS loaded,
           (SELECT count(*) FROM genre_totals WHERE track_genre = '') AS failed
), counts AS (
    SELECT *, deduplicated - complete + matched - valid + bad_users + bad_songs AS rejected,
           if(valid > 0, 'SUCCESS', 'SUCCESS_NO_DATA') AS outcome
    FROM sizes
)
SELECT job, DATE '2025-06-25' AS run_date, * EXCLUDE (job)
FROM (
    SELECT 'validation' AS job, outcome AS status, valid AS row_count, rejected AS error_count,
           complete - matched AS lost_plays
    FROM counts
    UNION ALL SELECT unnest(['metrics', 'archive']), outcome, valid, 0, NULL FROM counts
    UNION ALL SELECT 'serving-load', if(failed > 0, 'PARTIAL_SUCCESS', outcome), loaded, failed, NULL FROM counts
    UNION ALL SELECT 'daily-run', 'SUCCESS', valid, 0, NULL FROM counts
)
