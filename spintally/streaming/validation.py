"""Validate plays as they arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spintally.functions.times import utc_today
from spintally.operators.validation import PLAY_REJECTS, VALID, classify_plays
from spintally.plans.outputs import Outputs
from spintally.plans.validation import ENRICHED_COLUMNS
from spintally.plans.verdicts import StoredVerdicts, stored_verdicts
from spintally.schemas import DEFAULT_RUN_DATE
from spintally.scratch import create_scratch_dir
from spintally.session import run_concurrently
from spintally.sinks.ledger import PlayLedger
from spintally.sources.dataset import Dimensions, read_dimensions, read_table
from spintally.streaming.replay import replay
from spintally.streaming.runtime import FEED_COLUMNS, StreamJob


class ValidatePlays(StreamJob):
    """Append each play exactly once to the validated table or a quarantine table, even if late or redelivered.

    Rows are written under ``run_date``, which defaults to the UTC processing date.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dimensions: Dimensions,
        run_date: date | None = None,
    ):
        super().__init__(spark)
        self.outputs = Outputs(spark, root)
        self.ledger = PlayLedger(spark, f"{root}/plays")
        self.dimensions = dimensions
        self.run_date = run_date

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_date = self.run_date or utc_today()
        new_plays_df = self.ledger.admit(batch_df, batch_id).select(*FEED_COLUMNS)
        classified_df = classify_plays(
            new_plays_df, self.dimensions.users, self.dimensions.songs
        )
        with stored_verdicts(classified_df, self.outputs.root) as plays:

            def quarantine_rejects() -> None:
                for name, verdict in PLAY_REJECTS.items():
                    plays.append_once(
                        verdict, self.outputs.rejects[name], run_date, batch_id
                    )

            run_concurrently(
                self.spark,
                quarantine_rejects,
                lambda: self.accept(plays, run_date, batch_id),
            )

    def accept(self, plays: StoredVerdicts, run_date: date, batch_id: int) -> None:
        """Append the batch's valid plays to the validated table."""
        plays.append_once(VALID, self.outputs.validated, run_date, batch_id)


def stream_validate_plays(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Replay the plays in ``data_dir`` through :class:`ValidatePlays` and return the validated table."""
    job = ValidatePlays(
        spark,
        create_scratch_dir(spark, "run").path,
        read_dimensions(spark, data_dir),
        run_date,
    )
    replay(job, read_table(spark, data_dir, "streams"))
    return job.outputs.validated.read().select(*ENRICHED_COLUMNS)
