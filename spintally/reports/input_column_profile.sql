WITH cells AS (
    SELECT 'streams' AS table_name, *
    FROM (SELECT {'text': COLUMNS(*)::VARCHAR, 'kind': typeof(COLUMNS(*))} AS "\0" FROM streams)
    UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'users' AS table_name, *
    FROM (SELECT {'text': COLUMNS(*)::VARCHAR, 'kind': typeof(COLUMNS(*))} AS "\0" FROM users)
    UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'songs' AS table_name, *
    FROM (SELECT {'text': COLUMNS(*)::VARCHAR, 'kind': typeof(COLUMNS(*))} AS "\0" FROM songs)
    UNPIVOT (cell FOR column_name IN (*))
), counted AS (
    SELECT table_name, column_name, cell.text AS text, cell.kind AS kind, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(if(text IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(text = '', n, 0))::BIGINT AS empty_count,
       sum(if(kind IN ('INTEGER', 'BIGINT') AND try_cast(text AS BIGINT) <= 0, n, 0))::BIGINT AS nonpositive_count,
       count(text) AS distinct_count,
       max(if(text IS NULL, 0, n)) AS top_value_rows
FROM counted
GROUP BY table_name, column_name
