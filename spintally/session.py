"""SparkSession configuration and helpers for running multiple Spark actions from one job."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# These settings only affect performance and verbosity, never results.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Both thresholds use runtime size statistics. They avoid sorting plays to join mid-sized user and song tables.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One open writer per validation status lets a task write its plays without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

# Per session and config key: the original value (keyed by None), then each active scope's override in entry order.
_scoped_values: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_scoped_values_lock = Lock()


def build_session(
    app_name: str = "spintally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration take precedence over the SQL defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in get_unset_defaults(spark, SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries in ``defaults`` whose keys are not explicitly set in this session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def compact_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that compresses Parquet with Zstandard, unless the session configures a codec."""
    return rows.write.option(
        "compression",
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit.

    Overrides are visible to all threads sharing the session, so only use settings that are safe to change mid-query.
    Concurrent scopes may exit in any order: the original value is restored when the last one exits.
    """
    scope_token = object()
    try:
        with _scoped_values_lock:
            for key, value in settings.items():
                _scoped_values.setdefault(
                    (spark, key), {None: spark.conf.get(key, None)}
                )[scope_token] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _scoped_values_lock:
            for key in settings:
                _exit_conf_scope(spark, key, scope_token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the block exits. Lineage is kept, so partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _exit_conf_scope(spark: SparkSession, key: str, scope_token: object) -> None:
    values_by_scope = _scoped_values.get((spark, key), {})
    if scope_token not in values_by_scope:
        return
    del values_by_scope[scope_token]
    if len(values_by_scope) == 1:
        del _scoped_values[spark, key]
    if (value := next(reversed(values_by_scope.values()))) is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
