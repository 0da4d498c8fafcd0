"""Streaming ingestion of raw rating files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.statistics import sums
from ratewright.operators.joins import union_by_name
from ratewright.plans.ingestion import parse_ratings
from ratewright.runtime.parallel import run_in_parallel
from ratewright.sources.lines import stream_lines
from ratewright.sources.table import Table
from ratewright.streaming.job import StreamJob


class LineIngestionJob(StreamJob):
    """Appends valid records to ``ratings`` and malformed lines to ``rating_quarantine``.

    The ``ledger`` audit table has one row per source batch, even if its files span several micro-batches.
    """

    table_name = "ledger"

    def stream(self) -> DataFrame:
        return stream_lines(self.spark, self.inbox, **self.source_options)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_ratings(batch_df)
        accepted_metrics_df = parsed.accepted.selectExpr(
            "batch_no",
            "1 AS n_accepted",
            "0 AS n_quarantined",
            "rating AS rating_sum",
            "ts AS min_ts",
            "ts AS max_ts",
        )
        quarantined_metrics_df = parsed.quarantined.selectExpr(
            "batch_no", "0 AS n_accepted", "1 AS n_quarantined", "0D AS rating_sum"
        )
        run_in_parallel(
            self.spark,
            partial(
                Table(self.spark, f"{self.output}/ratings").append,
                parsed.accepted,
                batch_id,
            ),
            partial(
                Table(self.spark, f"{self.output}/rating_quarantine").append,
                parsed.quarantined,
                batch_id,
            ),
            partial(
                self.table.upsert,
                union_by_name([accepted_metrics_df, quarantined_metrics_df]),
                batch_id,
            ),
        )

    @staticmethod
    def merge(metrics_df: DataFrame) -> DataFrame:
        return metrics_df.groupBy("batch_no").agg(
            *sums("n_accepted", "n_quarantined", "rating_sum"),
            F.min("min_ts").alias("min_ts"),
            F.max("max_ts").alias("max_ts"),
        )
