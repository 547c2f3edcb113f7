"""Model tests: check exact outputs against brute force on edge cases, and prediction accuracy on held-out plays."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from spintally.functions.times import date_literal, start_of_day
from spintally.models import churn, forecast, recommendations, tastes
from spintally.schemas import STREAMS
from spintally.sources.dataset import read_complete_rows, read_play_log
from tests.support import (
    assert_rows,
    make_dataframe,
    rows_of,
    sample_dir,
    fetch_sql_rows,
)

NOON = datetime(2025, 6, 2, 12)


@pytest.fixture(scope="module")
def larger_dir() -> str:
    """Return the path to a sample with enough listeners for meaningful accuracy metrics."""
    return sample_dir("sf0.01")


def group_by_key(pairs: list[tuple]) -> dict[object, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def tracks_by_listener(data_dir: str, comparison: str) -> dict[int, set[str]]:
    query = f"SELECT user_id, track_id FROM distinct_plays WHERE listen_time {comparison} DATE '2025-06-19'"
    return group_by_key(fetch_sql_rows(query, data_dir))


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def build_taste_profiles(data_dir: str) -> pd.DataFrame:
    plays = pd.DataFrame(
        fetch_sql_rows("SELECT user_id, track_genre FROM valid_plays", data_dir),
        columns=["user", "genre"],
    )
    return pd.crosstab(plays.user, plays.genre, normalize="index")


def test_recommends_top_ten_unplayed_tracks_per_listener(spark, data_dir):
    history = tracks_by_listener(data_dir, "<")
    catalog = set().union(*history.values())
    recs_by_user = defaultdict(list)
    for user, *entry in rows_of(recommendations.recommend_tracks(spark, data_dir)):
        recs_by_user[user].append(entry)

    assert set(recs_by_user) == {
        user for user, played in history.items() if played != catalog
    }
    for user, entries in recs_by_user.items():
        ranks, tracks, scores = map(list, zip(*entries))
        assert ranks == list(range(1, min(10, len(catalog - history[user])) + 1))
        assert (
            len(set(tracks)) == len(tracks) and set(tracks) <= catalog - history[user]
        )
        assert scores == sorted(scores, reverse=True)


def test_small_catalog_yields_fewer_recommendations_with_neighbours_first(spark):
    history = {1: ["a", "b", ""], 2: ["a"], 3: [""], 4: [""]}
    plays = [
        (user, track, NOON + timedelta(minutes=i))
        for user in history
        for i, track in enumerate(history[user])
    ]
    recs_df = recommendations.recommend(make_dataframe(spark, plays, STREAMS.ddl)).drop(
        "score"
    )
    assert_rows(
        recs_df,
        [(2, 1, "b"), (2, 2, ""), (3, 1, "b"), (3, 2, "a"), (4, 1, "b"), (4, 2, "a")],
    )


def test_recommendations_match_brute_force_with_high_degree_track(spark):
    rng = random.Random(0)
    history = [
        ["hub", *rng.sample([f"t{n}" for n in range(90)], rng.choice([1, 2, 3, 70]))]
        for _ in range(150)
    ]
    minute = timedelta(minutes=1)
    plays = [
        (user, track, NOON + i * minute)
        for user, tracks in enumerate(history)
        for i, track in enumerate(tracks)
    ]
    listener_counts = Counter(track for _, track, _ in plays)
    edges = defaultdict(Counter)
    for src, dst in (pair for tracks in history for pair in pairwise(tracks)):
        edges[src][dst] += 1
        edges[dst][src] += 1

    def get_top_tracks(tracks: list[str]) -> list[str]:
        scores = Counter()
        for track in tracks:
            for candidate in edges[track].keys() - set(tracks):
                affinity = (
                    edges[track][candidate]
                    / (edges[track].total() + 5)
                    * np.sqrt(listener_counts[candidate])
                )
                scores[candidate] = max(
                    scores[candidate], int(np.log1p(1) * affinity / 1e-6)
                )
        return sorted(scores, key=lambda candidate: (-scores[candidate], candidate))[:3]

    expected = [
        (user, *entry)
        for user, tracks in enumerate(history)
        for entry in enumerate(get_top_tracks(tracks), 1)
    ]
    assert_rows(
        recommendations.recommend(make_dataframe(spark, plays, STREAMS.ddl), k=3).drop(
            "score"
        ),
        expected,
    )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, larger_dir):
    history = tracks_by_listener(larger_dir, "<")
    holdout = tracks_by_listener(larger_dir, ">=")
    listener_counts = Counter(track for played in history.values() for track in played)
    popular_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    baseline_hits = sum(
        len(
            holdout[user].intersection(
                islice((track for track in popular_tracks if track not in played), 10)
            )
        )
        for user, played in history.items()
    )
    recommended = rows_of(recommendations.recommend_tracks(spark, larger_dir))
    assert (
        sum(track in holdout[user] for user, _, track, _ in recommended)
        >= 1.25 * baseline_hits
    )


def test_churn_reports_recency_and_labels_for_active_listeners(spark, data_dir):
    expected_sql = """
        SELECT user_id, DATE '2025-06-12' - (max(listen_time) FILTER (listen_time < DATE '2025-06-12'))::DATE AS silent,
               max(listen_time) < DATE '2025-06-12'
        FROM distinct_plays
        WHERE listen_time >= DATE '2025-05-15' AND listen_time < DATE '2025-06-26'
        GROUP BY user_id HAVING silent IS NOT NULL"""
    assert_rows(
        churn.predict_listener_churn(spark, data_dir).drop("churn_probability"),
        fetch_sql_rows(expected_sql, data_dir),
    )


def test_churn_predictions_beat_recency_baseline_without_leakage(spark, larger_dir):
    cutoff = date(2025, 6, 12)
    predictions = (
        churn.predict_listener_churn(spark, larger_dir, cutoff)
        .orderBy("user_id")
        .toPandas()
    )
    history_df = read_complete_rows(spark, larger_dir).where(
        col("listen_time") < start_of_day(cutoff)
    )
    history_only_predictions = (
        churn.predict_churn(history_df, cutoff).orderBy("user_id").toPandas()
    )
    probability = predictions.churn_probability
    churned = predictions.churned

    assert list(probability) == pytest.approx(
        list(history_only_predictions.churn_probability)
    )
    assert area_under_curve(probability, churned) > area_under_curve(
        predictions.days_silent, churned
    )
    assert (
        probability.between(0, 1).all()
        and abs(probability.mean() - churned.mean()) <= 0.1
    )


def test_forecast_reports_baseline_and_actual_plays_for_every_known_genre(
    spark, data_dir
):
    expected_sql = """
        SELECT track_genre, day, count(*) FILTER (listen_date BETWEEN DATE '2025-05-22' AND DATE '2025-06-18') / 28,
               count(*) FILTER (listen_date = day)
        FROM (SELECT *, DATE '2025-06-19' + unnest(range(7))::INT AS day FROM valid_plays)
        GROUP BY track_genre, day HAVING min(listen_date) < DATE '2025-06-19'"""
    assert_rows(
        forecast.forecast_genre_plays(spark, data_dir).drop("forecast_plays"),
        fetch_sql_rows(expected_sql, data_dir),
    )


def test_forecast_beats_four_week_mean_without_leakage(spark):
    start = date(2025, 6, 19)
    counts_df = read_play_log(spark, sample_dir("sf0.1")).genre_counts(["listen_date"])
    predictions, history_only_predictions = (
        forecast.forecast_week(input_df, start)
        .orderBy("track_genre", "forecast_date")
        .toPandas()
        for input_df in (
            counts_df,
            counts_df.where(col("listen_date") < date_literal(start)),
        )
    )
    errors = (
        predictions[["forecast_plays", "baseline_plays"]]
        .sub(predictions.actual_plays, axis="index")
        .abs()
        .sum()
    )

    assert list(predictions.forecast_plays) == pytest.approx(
        list(history_only_predictions.forecast_plays)
    )
    assert (
        predictions.forecast_plays >= 0
    ).all() and errors.forecast_plays <= 0.95 * errors.baseline_plays


def test_forecast_uses_full_history_and_is_robust_to_epoch_dates(spark):
    start = date(2025, 6, 19)
    schema = "listen_date date, track_genre string, total_genre_listens bigint"
    steady_rows = [
        (start - timedelta(days=lag), "steady", 10) for lag in range(1, 15)
    ] + [(date(1970, 1, 1), "steady", 1)]
    counts_df = make_dataframe(
        spark, [*steady_rows, (start - timedelta(weeks=20), "old", 10)], schema
    )
    weekly_totals = dict(
        rows_of(
            forecast.forecast_week(counts_df, start)
            .groupBy("track_genre")
            .sum("forecast_plays")
        )
    )
    assert (
        weekly_totals["steady"] == pytest.approx(70, rel=1e-3)
        and 0 < weekly_totals["old"] < 1
    )


@pytest.mark.parametrize("folder", ["data_dir", "small_dir"])
def test_segment_distances_and_top_genres_are_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profiles = build_taste_profiles(data_dir)
    assignments = (
        tastes.listener_taste_segments(spark, data_dir).orderBy("user_id").toPandas()
    )
    centroids = profiles.groupby(assignments.segment.to_numpy()).transform("mean")

    assert list(assignments.user_id) == list(profiles.index)
    assert list(assignments.top_genre) == list(
        profiles[sorted(profiles.columns)].idxmax(axis="columns")
    )
    assert list(assignments.squared_distance) == pytest.approx(
        list(((profiles - centroids) ** 2).sum(axis="columns"))
    )


def test_eight_segments_converge_and_explain_variance(spark, larger_dir):
    profiles = build_taste_profiles(larger_dir).to_numpy()
    assignments = (
        tastes.listener_taste_segments(spark, larger_dir).orderBy("user_id").toPandas()
    )
    assert set(assignments.segment) == set(range(8))

    centroids = [
        profiles[assignments.segment == segment].mean(axis=0) for segment in range(8)
    ]
    nearest_segment = np.argmin(
        [((profiles - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
    )
    assert (nearest_segment == assignments.segment).mean() >= 0.95
    assert (
        assignments.squared_distance.sum()
        <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_clustering_separates_listeners_by_rare_genres_at_high_cardinality(spark):
    common = [
        (user, f"common {genre}", 1)
        for user in range(80)
        for genre in range(1500)
        if (user + genre) % 3 == 0
    ]
    favourites = [(user, f"rare {user % 8}", 5000) for user in range(80)]
    assignments_df = tastes.cluster_listeners(
        make_dataframe(
            spark,
            common + favourites,
            "user_id bigint, track_genre string, plays bigint",
        )
    )
    pairs = rows_of(assignments_df.select(col("user_id") % 8, "segment").distinct())
    assert sorted(segment for _, segment in pairs) == list(range(8))


def test_frequent_genre_sets_match_brute_force(spark, data_dir):
    users_by_genre = group_by_key(
        fetch_sql_rows("SELECT track_genre, user_id FROM valid_plays", data_dir)
    )
    all_users = set().union(*users_by_genre.values())
    itemsets = [((), all_users)]
    for genre in sorted(users_by_genre):
        candidates = [
            ((*genres, genre), users & users_by_genre[genre])
            for genres, users in itemsets
        ]
        itemsets += [
            (genres, users)
            for genres, users in candidates
            if len(users) >= 10 and 50 * len(users) >= len(all_users)
        ]

    expected = [
        (genres, len(genres), len(users), len(users) / len(all_users))
        for genres, users in itemsets
        if genres[1:]
    ]
    assert expected
    assert_rows(tastes.frequent_genre_sets(spark, data_dir), expected)
