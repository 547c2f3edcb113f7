SELECT * FROM distinct_plays
