SELECT first(track_genre) OVER (spellings ORDER BY listen_count DESC, track_genre) AS usual_spelling,
       track_genre, listen_count, listen_count / sum(listen_count) OVER spellings AS share
FROM genre_totals
WINDOW spellings AS (PARTITION BY lower(nfc_normalize(trim(track_genre))))
QUALIFY count(*) OVER spellings > 1
