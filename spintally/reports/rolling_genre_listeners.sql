WITH visits AS (SELECT DISTINCT track_genre, listen_date AS heard_on, user_id FROM valid_plays)
SELECT track_genre, listen_date,
       count(DISTINCT user_id) FILTER (heard_on = listen_date) AS listeners_1d,
       count(DISTINCT user_id) FILTER (heard_on > listen_date - 7) AS listeners_7d,
       count(DISTINCT user_id) AS listeners_28d,
       listeners_1d / listeners_28d AS stickiness
FROM (SELECT DISTINCT track_genre, heard_on AS listen_date FROM visits) JOIN visits USING (track_genre)
WHERE heard_on BETWEEN listen_date - 27 AND listen_date
GROUP BY track_genre, listen_date
