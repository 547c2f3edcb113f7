"""The validation job: clean and enrich the raw plays, and quarantine invalid records."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spintally.functions.names import quoted
from spintally.functions.times import parse_run_date
from spintally.operators.matching import bucket_space
from spintally.operators.validation import (
    LOST,
    PLAY_REJECTS,
    VALID,
    ValidationResult,
    validate,
)
from spintally.plans.outputs import (
    ENRICHED_TYPES,
    Outputs,
    ProgressListener,
    ignore_progress,
)
from spintally.plans.verdicts import stored_verdicts
from spintally.schemas import DEFAULT_RUN_DATE, STORAGE_SORT_COLUMNS
from spintally.session import run_concurrently
from spintally.sinks.status import SUCCESS, SUCCESS_NO_DATA, JobOutcome
from spintally.sinks.table import Table
from spintally.sources.inputs import Inputs, RawInputs, register_inputs
from spintally.sources.parquet import create_empty_dataframe

JOB_NAME = "validation"
VALIDATED_WRITTEN = "validated plays written"

ENRICHED_COLUMNS = tuple(ENRICHED_TYPES)


def write_processed(table: Table, rows: DataFrame, run_date: date) -> int:
    """Overwrite a single ``processed_date`` partition with ``rows`` and return the row count."""
    return table.replace_partition(rows, run_date)["rows"]


def write_validation(
    outputs: Outputs,
    validation: ValidationResult,
    run_date: date,
    rejects_only: bool = False,
    bucketed: bool = False,
) -> dict[str, int]:
    """Overwrite one partition of the validated table and the four reject sets; return counts by verdict and by set.

    An empty set writes no partition and deletes any from an earlier run. Plays are deduplicated and joined only
    once, unless ``bucketed``: those joins use no disk, so they are recomputed to avoid writing the plays twice.
    """
    tables = {verdict: outputs.rejects[name] for name, verdict in PLAY_REJECTS.items()}
    # Staged files can be moved into a new partition, but must be rewritten to overwrite an existing one.
    skip_staging = bucketed and not rejects_only and outputs.validated.has(run_date)
    if not rejects_only and not skip_staging:
        tables[VALID] = outputs.validated

    def write_plays() -> dict[str, int]:
        with stored_verdicts(
            validation.plays, outputs.root, list(tables)
        ) as staged_plays:
            for verdict, table in tables.items():
                staged_plays.replace(verdict, table, run_date)
        if skip_staging:
            write_processed(
                outputs.validated,
                validation.validated.sortWithinPartitions(*STORAGE_SORT_COLUMNS),
                run_date,
            )
        return staged_plays.counts | {
            name: staged_plays.counts[verdict] for name, verdict in PLAY_REJECTS.items()
        }

    rejects = validation.dimension_rejects
    dimension_writes = (
        partial(write_processed, outputs.rejects[name], df, run_date)
        for name, df in rejects.items()
    )
    play_counts, *dimension_counts = run_concurrently(
        outputs.spark, write_plays, *dimension_writes
    )
    return play_counts | dict(zip(rejects, dimension_counts))


def validate_and_write(
    outputs: Outputs, raw: RawInputs, run_date: date, rejects_only: bool = False
) -> dict[str, int]:
    """Validate the raw tables and write the result with :func:`write_validation`."""
    with bucket_space(outputs.spark, outputs.root) as bucket_dir:
        validation = validate(raw.streams, raw.users, raw.songs, bucket_dir)
        return write_validation(
            outputs, validation, run_date, rejects_only, bucketed=bucket_dir.has()
        )


def run_validation(
    inputs: Inputs,
    outputs: Outputs,
    run_timestamp: str | date,
    on_progress: ProgressListener = ignore_progress,
) -> JobOutcome:
    """Write the validated plays and the four reject sets for the run date, and record the outcome.

    An input table missing required columns fails the job before any table is written.
    """
    run_date = parse_run_date(run_timestamp)

    def run_job() -> JobOutcome:
        raw = inputs.load(outputs.spark)
        row_counts = validate_and_write(outputs, raw, run_date)
        reject_counts = {
            f"rejected_{name}": row_counts[name] for name in outputs.rejects
        }
        job_counts = {"lost_plays": row_counts[LOST], **reject_counts}
        message = f"{row_counts[VALID]} plays validated, {row_counts[LOST]} lost for want of a usable user or song"
        if raw.refused_files is not None:
            job_counts["refused_files"] = write_processed(
                outputs.refused_files, raw.refused_files, run_date
            )
            message += f"; {job_counts['refused_files']} refused files are named in {outputs.refused_files.root.path}"
        on_progress(VALIDATED_WRITTEN)
        status = SUCCESS if row_counts[VALID] else SUCCESS_NO_DATA
        return JobOutcome(
            status, message, row_counts[VALID], sum(reject_counts.values()), job_counts
        )

    return outputs.status.run(JOB_NAME, run_date, run_job)


def validate_and_enrich(
    spark: SparkSession,
    data_dir: str,
    run_timestamp: str | date = DEFAULT_RUN_DATE,
    output_root: str | None = None,
) -> DataFrame:
    """Run the validation job on ``data_dir`` and return the validated plays as written."""
    outputs = Outputs(spark, output_root)
    inputs = register_inputs(spark, data_dir)
    if run_validation(inputs, outputs, run_timestamp).row_count:
        validated_df = outputs.validated.read([parse_run_date(run_timestamp)])
    else:
        # No files were written, so the extra columns cannot be inferred from the output.
        raw = inputs.load(spark)
        schema = validate(raw.streams, raw.users, raw.songs).validated.schema
        validated_df = create_empty_dataframe(
            spark, schema.add("processed_date", "date")
        )
    return validated_df.select(
        *ENRICHED_COLUMNS, *map(quoted, validated_df.drop(*ENRICHED_COLUMNS).columns)
    )


def quarantine_rejects(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_root: str | None = None,
) -> DataFrame:
    """Write the four reject sets for ``data_dir`` and return their union, with the set name in ``reject_set``."""
    outputs = Outputs(spark, output_root)
    raw = register_inputs(spark, data_dir).load(spark)
    validate_and_write(outputs, raw, run_date, rejects_only=True)
    reject_dfs = run_concurrently(
        spark, *(partial(table.read, [run_date]) for table in outputs.rejects.values())
    )
    labeled_dfs = (
        df.withColumn("reject_set", lit(name))
        for name, df in zip(outputs.rejects, reject_dfs)
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    )
    return combined_df.select("reject_set", *ENRICHED_COLUMNS, "processed_date")
