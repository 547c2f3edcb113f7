WITH per_listener AS (
    SELECT track_id, user_id, count(*) AS plays, sum(duration_ms) AS heard, max(listen_time) AS latest
    FROM valid_plays
    GROUP BY ALL
)
SELECT track_id, track_name, track_genre, coalesce(sum(plays), 0)::BIGINT AS song_plays,
       count(user_id) AS unique_listeners, count(*) FILTER (plays > 1) AS repeat_listeners,
       coalesce(sum(heard), 0)::BIGINT AS total_listening_time_ms, max(latest) AS last_listen,
       coalesce(sum(plays), 0) / sum(sum(plays)) OVER (PARTITION BY track_genre) AS genre_share
FROM usable_songs LEFT JOIN per_listener USING (track_id)
GROUP BY track_id, track_name, track_genre
