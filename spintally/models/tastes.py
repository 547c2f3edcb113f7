"""Genre preference models: listener segmentation and frequent genre itemsets."""

from fractions import Fraction
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
)

from spintally.operators.joins import lookup
from spintally.operators.ranking import most_frequent, with_distributed_rank
from spintally.reports.audiences import collect_listener_genres
from spintally.scratch import materialize, save, saved
from spintally.sources.dataset import read_play_log


def cluster_listeners(
    listener_totals: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster listeners with k-means on genre shares, computed from ``plays`` per genre and listener.

    Returns each listener's ``segment``, the ``squared_distance`` to its centroid, and their ``top_genre``.
    """
    totals = materialize(
        listener_totals.select("user_id", "track_genre", "plays"), "tastes"
    )
    assignments = _segmented_profiles(totals, num_segments, seed)

    shares = assignments.select(
        "user_id",
        "segment",
        "top_genre",
        explode("shares").alias("track_genre", "share"),
    )
    segment_window = Window.partitionBy("segment")
    centroids = (
        shares.groupBy("segment", "track_genre")
        .agg(
            F.sum("share").alias("total"),
            count_if(col("track_genre") == col("top_genre")).alias("fans"),
        )
        .select(
            "segment",
            "track_genre",
            (col("total") / F.sum("fans").over(segment_window)).alias("mean"),
        )
        .withColumn("mean_length", F.sum(col("mean") ** 2).over(segment_window))
    )
    # |p - m|^2 = |m|^2 + sum(p * (p - 2m)), so the sum only needs the genres that the listener played.
    squared_distance = F.max("mean_length") + F.sum(
        col("share") * (col("share") - 2 * col("mean"))
    )
    return (
        lookup(
            shares, materialize(centroids, "segment-means"), ["segment", "track_genre"]
        )
        .groupBy("user_id", "segment", "top_genre")
        .agg(greatest(squared_distance, lit(0.0)).alias("squared_distance"))
        .select("user_id", "segment", "squared_distance", "top_genre")
    )


def mine_frequent_itemsets(
    audiences: DataFrame,
    min_support: Fraction = Fraction("0.02"),
    min_listeners: int = 10,
) -> DataFrame:
    """Find frequent itemsets of two or more genres with FP-growth, given distinct (genre, listener) pairs."""
    baskets = save(collect_listener_genres(audiences).select("genres"), "baskets")
    num_listeners = max(baskets.row_count, 1)
    min_count = max(ceil(min_support * num_listeners), min_listeners)
    # Subtract 0.5 from the count so that floating-point rounding cannot shift the threshold.
    model = FPGrowth(
        itemsCol="genres", minSupport=min((min_count - 0.5) / num_listeners, 1.0)
    ).fit(baskets.rows)
    return model.freqItemsets.filter(
        (size("items") >= 2) & (col("freq") >= min_count)
    ).select(
        sort_array("items").alias("genres"),
        size("items").alias("set_size"),
        col("freq").alias("listeners"),
        (col("freq") / num_listeners).alias("support"),
    )


def listener_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listeners in ``data_dir`` into eight taste segments."""
    return cluster_listeners(read_play_log(spark, data_dir).listener_totals())


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre combinations shared by at least 2% of the listeners in ``data_dir``, and by at least ten."""
    return mine_frequent_itemsets(read_play_log(spark, data_dir).audiences())


def _segmented_profiles(totals: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Fit k-means on sparse genre vectors and return each listener's ``shares``, ``top_genre`` and ``segment``."""
    ranked_genres = with_distributed_rank(
        totals.groupBy("track_genre").count(), [], "count", "track_genre"
    )
    genre_index = save(
        ranked_genres.select("track_genre", (col("rank") - 1).alias("index")), "genres"
    )
    genre_plays = sort_array(
        collect_list(struct("index", "track_genre", "plays"))
    ).alias("played")
    listeners = (
        lookup(totals, genre_index.rows, "track_genre")
        .groupBy("user_id")
        .agg(
            genre_plays,
            F.sum("plays").alias("all_plays"),
            most_frequent("track_genre", "plays").alias("top_genre"),
        )
    )
    shares = transform("played.plays", lambda plays: plays / col("all_plays"))
    # Match Spark's storage schema for sparse vectors, so the column can be read back as one without a Python UDF.
    vector_schema = VectorUDT.sqlType().simpleString()
    vector = struct(lit(0), lit(genre_index.row_count), "played.index", shares).cast(
        vector_schema
    )
    shares_by_genre = map_from_arrays("played.track_genre", shares).alias("shares")
    profiles = listeners.select(
        "user_id", "top_genre", shares_by_genre, vector.alias("features")
    )
    if not genre_index.row_count:
        return profiles.withColumn("segment", lit(0))

    with saved(profiles, "profiles") as saved_profiles:
        schema = profiles.drop("features").schema.add("features", VectorUDT())
        vectors = totals.sparkSession.read.schema(schema).parquet(
            saved_profiles.folder.path
        )
        # The block solver fails when there are fewer distinct profiles than segments.
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=1e-3,
            predictionCol="segment",
            solver="row",
        )
        return materialize(
            kmeans.fit(vectors).transform(vectors).drop("features"), "segments"
        )
