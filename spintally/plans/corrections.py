"""Upsert user and song corrections into the dimension tables and revalidate the affected plays."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    octet_length,
    when,
)

from spintally.functions.times import start_of_day
from spintally.operators.dedup import min_row, valid_dimension_rows
from spintally.operators.joins import lookup
from spintally.operators.matching import bucket_space
from spintally.operators.quality import (
    drop_null_rows,
    reject_null_rows,
    require_columns,
)
from spintally.operators.validation import (
    NONPOSITIVE,
    VALID,
    prepare_input,
    classify_play_log,
)
from spintally.plans import validation
from spintally.plans.outputs import Outputs
from spintally.schemas import (
    DEFAULT_RUN_DATE,
    PLAY_KEY,
    SONGS,
    STREAMS,
    USERS,
    InputSpec,
)
from spintally.scratch import MaterializedResult, materialize, save, create_scratch_dir
from spintally.session import cached, run_concurrently
from spintally.sinks.keyed import KeyedTable
from spintally.sinks.table import Table
from spintally.sources.dataset import read_table
from spintally.sources.inputs import RawInputs, register_inputs

KEPT = "kept"
INSERTED = "inserted"
REPLACED = "replaced"
_MERGE_COLUMNS = ("delivered_at", "merge_action")
_ROW_OVERHEAD_BYTES = 16


def starting_rows(raw: DataFrame, spec: InputSpec) -> DataFrame:
    """Clean a raw user or song table and add the merge metadata columns needed to apply corrections."""
    merge_defaults = {
        "delivered_at": lit(None).cast("timestamp_ntz"),
        "merge_action": lit(KEPT),
    }
    return valid_dimension_rows(prepare_input(raw, spec), spec).withColumns(
        merge_defaults
    )


def apply_corrections(
    existing: DataFrame, corrections: DataFrame, spec: InputSpec
) -> DataFrame:
    """Return each key's latest valid correction, or its existing row if it has none. Ties go to the smallest row.

    Existing rows are ranked by their own ``delivered_at``, so duplicate and out-of-order corrections are safe.
    """
    value_columns = [
        column
        for column in existing.columns
        if column not in (*spec.key, "merge_action")
    ]
    versions = existing.unionByName(
        drop_null_rows(corrections, spec.mandatory), allowMissingColumns=True
    )
    delivered_at = col("delivered_at")
    latest_first = [
        delivered_at.isNull(),
        start_of_day(date(1970, 1, 1)) - delivered_at,
    ]
    latest = versions.groupBy(*spec.key).agg(
        min_row(versions, value_columns, *latest_first).alias("winner"),
        count_if(col("merge_action") != INSERTED).alias("starting_rows"),
    )
    action = when(col("winner.delivered_at").isNull(), KEPT).when(
        col("starting_rows") > 0, REPLACED
    )
    return latest.select(
        *spec.key, "winner.*", action.otherwise(INSERTED).alias("merge_action")
    )


class StoredDimension:
    """A cleaned, persisted user or song dimension table, with a quarantine for invalid corrections."""

    def __init__(self, spark: SparkSession, root: str, spec: InputSpec):
        self.spec = spec
        self.table = KeyedTable(spark, f"{root}/dimensions/{spec.name}", spec.key)
        self.quarantine = Table(spark, f"{root}/bad-records/{spec.name}_corrections")

    def is_loaded(self) -> bool:
        return self.table.version() >= 0

    def load(self, raw: DataFrame) -> None:
        """Fully reload the dimension from a raw table."""
        self.table.reset(starting_rows(raw, self.spec))

    def merge(self, corrections: DataFrame) -> None:
        """Upsert whole rows, writing only the corrected keys. Corrections missing a mandatory value are quarantined."""
        spec, table = self.spec, self.table
        require_columns(
            corrections, [*spec.columns, "delivered_at"], f"{spec.name} corrections"
        )
        if not self.is_loaded():
            raise ValueError(
                f"{table.root.path} has to be loaded before corrections can be merged into it"
            )
        valid_df, invalid_df = (
            rule(corrections, spec.mandatory)
            for rule in (drop_null_rows, reject_null_rows)
        )
        quarantined_df = self.quarantine.read(schema=invalid_df.schema)
        run_concurrently(
            table.spark,
            lambda: table.upsert(
                apply_corrections(table.rows_of(valid_df), valid_df, spec),
                table.version() + 1,
            ),
            lambda: self.quarantine.append(invalid_df.subtract(quarantined_df)),
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def corrected_rows(self) -> DataFrame:
        """Return the latest applied correction for each corrected key."""
        return self.table.read(
            lambda df: df.filter(col("delivered_at").isNotNull())
        ).drop("merge_action")


@dataclass(frozen=True)
class Corrections:
    users: DataFrame
    songs: DataFrame


def run_replay(
    raw: RawInputs, corrections: Corrections, outputs: Outputs, run_date: date
) -> DataFrame:
    """Revalidate the plays of every corrected user and track, and return those whose outcome changed.

    The corrections are merged into the user and song dimensions under the output root. Plays are validated against
    all corrections stored there, so a replay never undoes an earlier one.

    Affected rows are replaced in the date's validated plays, archived or not, and in its ``joined`` quarantine. This
    inserts recovered plays, updates restated ones and quarantines withdrawn ones. Other plays cannot change and are
    carried over without being deduplicated or joined again. Replays are idempotent: a second run finds no changes.
    """
    spark = outputs.spark
    validated = outputs.plays_of(run_date)
    if not validated.has(run_date) and not outputs.status.last(
        validation.JOB_NAME, run_date
    ):
        raise ValueError(
            f"{run_date} was never validated under {outputs.root}, so there is nothing to replay"
        )

    def update_dimension(
        df: DataFrame, updates: DataFrame, spec: InputSpec
    ) -> tuple[DataFrame, MaterializedResult]:
        dimension = StoredDimension(spark, outputs.root, spec)
        if not dimension.is_loaded():
            dimension.load(df)
        dimension.merge(updates)
        # Materialize the corrections so their size is known and a small key set is joined without shuffling the plays.
        key_bytes = F.sum(octet_length(concat_ws("", *spec.key)) + _ROW_OVERHEAD_BYTES)
        latest_corrections = save(
            dimension.corrected_rows(), "corrections", key_bytes=key_bytes
        )
        current = apply_corrections(
            starting_rows(df, spec), latest_corrections.rows, spec
        )
        return materialize(current.drop(*_MERGE_COLUMNS), spec.name), latest_corrections

    (users, user_corrections), (songs, song_corrections) = run_concurrently(
        spark,
        partial(update_dimension, raw.users, corrections.users, USERS),
        partial(update_dimension, raw.songs, corrections.songs, SONGS),
    )

    def filter_affected(plays: DataFrame, affected: bool = True) -> DataFrame:
        for key, latest_corrections in (
            ("track_id", song_corrections),
            ("user_id", user_corrections),
        ):
            keys = latest_corrections.rows.select(key, lit(True).alias(f"_{key}"))
            plays = lookup(
                plays,
                keys,
                key,
                "left",
                keyed_bytes=latest_corrections.figures["key_bytes"] or 0,
            )
        return plays.filter(
            coalesce("_track_id", "_user_id", lit(False)) == affected
        ).drop("_track_id", "_user_id")

    def read_partition(table: Table) -> DataFrame:
        return table.read([run_date]).drop("processed_date")

    def rewrite_partition(table: Table, verdict: str) -> None:
        unaffected = filter_affected(read_partition(table), False)
        combined = classified.having(verdict).unionByName(
            unaffected, allowMissingColumns=True
        )
        validation.write_processed(table, combined, run_date)

    streams = materialize(
        filter_affected(drop_null_rows(prepare_input(raw.streams, STREAMS), PLAY_KEY)),
        "affected",
    )
    with bucket_space(spark, outputs.root) as bucket_dir:
        classified = classify_play_log(streams, users, songs, bucket_dir)
        with cached(classified.rows):
            changes = materialize(
                diff_outcomes(
                    filter_affected(read_partition(validated)), classified.having(VALID)
                ),
                "changes",
            )
            quarantine = outputs.rejects["joined"]
            run_concurrently(
                spark,
                partial(rewrite_partition, validated, VALID),
                partial(rewrite_partition, quarantine, NONPOSITIVE),
            )
            if validated is not outputs.archive and outputs.archive.has(run_date):
                rewrite_partition(outputs.archive, VALID)
    return changes


def diff_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two sets of valid plays into recovered (added), withdrawn (removed) and restated (new genre or duration)."""

    def prefix_columns(plays: DataFrame, prefix: str) -> DataFrame:
        renames = {
            "track_genre": f"{prefix}_genre",
            "duration_ms": f"{prefix}_duration_ms",
        }
        return plays.select(*PLAY_KEY, *renames).withColumnsRenamed(renames)

    def has_changed(column: str) -> Column:
        return col(f"old_{column}") != col(f"new_{column}")

    kind = (
        when(col("old_genre").isNull(), "recovered")
        .when(col("new_genre").isNull(), "withdrawn")
        .when(has_changed("genre") | has_changed("duration_ms"), "restated")
    )
    return (
        prefix_columns(before, "old")
        .join(prefix_columns(after, "new"), list(PLAY_KEY), "full")
        .select(
            *PLAY_KEY,
            kind.alias("change_kind"),
            "old_genre",
            "new_genre",
            "old_duration_ms",
            "new_duration_ms",
        )
        .filter(col("change_kind").isNotNull())
    )


def merge_user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the cleaned users from ``data_dir``, merge ``user_updates`` into them, and return the result."""
    return _load_and_merge(spark, data_dir, USERS, "user_updates")


def merge_song_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the cleaned songs from ``data_dir``, merge ``song_updates`` into them, and return the result."""
    return _load_and_merge(spark, data_dir, SONGS, "song_updates")


def replay_after_corrections(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_root: str | None = None,
) -> DataFrame:
    """Validate ``data_dir``, replay it with its user and song corrections, and return the changed plays."""
    outputs = Outputs(spark, output_root)
    raw = register_inputs(spark, data_dir).load(spark)
    validation.run_validation(raw, outputs, run_date)
    corrections = Corrections(
        read_table(spark, data_dir, "user_updates"),
        read_table(spark, data_dir, "song_updates"),
    )
    return run_replay(raw, corrections, outputs, run_date)


def _load_and_merge(
    spark: SparkSession, data_dir: str, spec: InputSpec, corrections: str
) -> DataFrame:
    dimension = StoredDimension(spark, create_scratch_dir(spark, spec.name).path, spec)
    dimension.load(read_table(spark, data_dir, spec.name))
    dimension.merge(read_table(spark, data_dir, corrections))
    return dimension.read()
