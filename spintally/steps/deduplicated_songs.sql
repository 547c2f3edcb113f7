SELECT * FROM kept_songs
