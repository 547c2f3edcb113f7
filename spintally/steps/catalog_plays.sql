SELECT * FROM streams
