SELECT user_id, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
       min(listen_time) AS first_listen, max(listen_time) AS last_listen,
       first(track_id ORDER BY listen_time DESC, track_id DESC) AS last_track_id
FROM distinct_plays
GROUP BY user_id
