WITH ranked AS (
    SELECT listen_date, track_genre, count(*) AS total_genre_listens,
           (row_number() OVER (PARTITION BY listen_date ORDER BY count(*) DESC, track_genre))::INT AS rank
    FROM valid_plays
    GROUP BY listen_date, track_genre
), chart AS (
    SELECT *, listen_date - (row_number() OVER (PARTITION BY track_genre ORDER BY listen_date))::INT AS run
    FROM ranked
    WHERE rank <= 5
)
SELECT chart.listen_date, chart.rank, chart.track_genre, chart.total_genre_listens, ranked.rank AS previous_rank,
       (count(*) OVER (PARTITION BY chart.track_genre, run ORDER BY chart.listen_date))::INT AS days_in_chart
FROM chart LEFT JOIN ranked ON ranked.track_genre = chart.track_genre AND ranked.listen_date = chart.listen_date - 1
