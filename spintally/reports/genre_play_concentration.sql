WITH tracks AS (
    SELECT track_genre, count(*) AS plays,
           row_number() OVER by_plays AS place,
           sum(count(*)) OVER by_plays AS reached,
           sum(count(*)) OVER (PARTITION BY track_genre) AS total
    FROM valid_plays
    GROUP BY track_genre, track_id
    WINDOW by_plays AS (PARTITION BY track_genre ORDER BY count(*) DESC, track_id)
)
SELECT track_genre, total::BIGINT AS listen_count, count(*) AS played_tracks,
       sum(plays) FILTER (place <= 3) / total AS top3_share,
       min(place) FILTER (reached * 2 >= total) AS tracks_for_half,
       min(place) FILTER (reached * 10 >= total * 9) AS tracks_for_90pct
FROM tracks
GROUP BY track_genre, total
