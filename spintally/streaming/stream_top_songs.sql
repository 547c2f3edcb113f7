SELECT chart_date, track_genre,
       (row_number() OVER (PARTITION BY track_genre ORDER BY count(*) DESC, track_id))::INT AS rank,
       track_id, track_name, count(*) AS song_plays
FROM (SELECT *, (SELECT max(arrived_at)::DATE FROM streams) AS chart_date FROM valid_plays)
WHERE listen_date BETWEEN chart_date - 6 AND chart_date
GROUP BY chart_date, track_genre, track_id, track_name
QUALIFY rank <= 3
