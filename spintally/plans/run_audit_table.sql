WITH named AS (
    SELECT *,
           regexp_extract(split_part(file_path, '/', -1), '^(.+)_status_(\d{4}-\d\d-\d\d)\.json$', ['job', 'day'])
               AS name,
           CASE WHEN json_valid(payload) THEN payload END AS object
    FROM (SELECT DISTINCT * FROM status_writes)
), decoded AS (
    SELECT name.job AS job, try_cast(name.day AS DATE) AS run_date, written_at, payload,
           coalesce(json_type(object, '$.status') = 'VARCHAR', false) AS readable,
           CASE WHEN readable THEN object ->> '$.status' ELSE 'UNREADABLE' END AS status,
           CASE WHEN readable THEN object ->> '$.message' END AS message
    FROM named
)
SELECT job, run_date, status, message, written_at AS recorded_at,
       count(*) OVER writes AS write_count,
       count(*) FILTER (status = 'FAILED') OVER writes AS failed_writes,
       count(*) FILTER (NOT readable) OVER writes AS unreadable_writes
FROM decoded
WHERE run_date IS NOT NULL
WINDOW writes AS (PARTITION BY job, run_date)
QUALIFY row_number() OVER (writes ORDER BY written_at DESC, payload DESC NULLS LAST) = 1
