"""Collect data quality metrics during a write, and commit the data only if the checks pass.

The counts are collected as observed metrics, so they need no second scan and describe exactly
the rows that were written. They are recorded in the table's commit.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.statistics import has_missing_values
from ratewright.operators.grids import create_literal_table
from ratewright.sources.table import Table


@dataclass(frozen=True)
class WriteReport:
    """Write metrics: the row count, null and NaN counts per column, and row counts per named condition."""

    n_rows: int
    missing: Mapping[str, int]
    counts: Mapping[str, int]

    @classmethod
    def of(cls, table: Table) -> "WriteReport":
        """Load the report from the table's commit metadata without scanning any data."""
        return cls(**table.snapshot().properties["report"])

    @property
    def any_missing(self) -> bool:
        return any(self.missing.values())

    def as_rows(self, spark: SparkSession) -> DataFrame:
        """Return ``(column_name, n_rows, n_missing, any_missing)`` for each column."""
        rows = [
            (name, self.n_rows, count, count > 0)
            for name, count in self.missing.items()
        ]
        return create_literal_table(
            spark,
            rows,
            "column_name string, n_rows bigint, n_missing bigint, any_missing boolean",
        )


@dataclass(frozen=True)
class QualityChecks:
    """The expected row count, conditions that no row may match, and conditions that are only counted."""

    expected_rows: int | None = None
    forbidden: Mapping[str, Column] = field(default_factory=dict)
    counted: Mapping[str, Column] = field(default_factory=dict)

    def faults(self, report: WriteReport) -> list[str]:
        """Return a message for each failed check."""
        failures = [
            f"{report.counts[name]} rows are {name}"
            for name in self.forbidden
            if report.counts[name]
        ]
        if self.expected_rows not in (None, report.n_rows):
            failures.append(
                f"{report.n_rows} rows were written instead of {self.expected_rows}"
            )
        return failures


class QualityCheckError(Exception):
    """Raised when a write fails its checks. The data stays in ``folder`` for inspection, invisible to table readers."""

    def __init__(self, failures: list[str], report: WriteReport, folder: str):
        super().__init__(
            f"Not published, because {' and '.join(failures)}; see {folder}"
        )
        self.report = report
        self.folder = folder


def publish_checked(
    table: Table,
    rows: DataFrame,
    checks: QualityChecks = QualityChecks(),
    partition_by: str | None = None,
    options: Mapping[str, object] | None = None,
    only_observed: tuple[str, ...] = (),
    **properties: object,
) -> DataFrame:
    """Replace the table with ``rows`` and read it back. If a check fails, raise and keep the previous version.

    ``options`` are passed to the Parquet writer. Columns in ``only_observed`` are available to the checks
    but are not written.
    """
    conditions = {**checks.counted, **checks.forbidden}
    output_df = rows.drop(*only_observed)
    predicates = [
        F.lit(True),
        *(has_missing_values(output_df.select(name)) for name in output_df.columns),
        *conditions.values(),
    ]

    def write_and_validate(folder: str) -> dict:
        # Observe in the write stage so that retried tasks count once and sampling passes are not counted.
        observation = Observation()
        observed_df = rows.observe(
            observation,
            *[
                F.count_if(predicate).alias(str(i))
                for i, predicate in enumerate(predicates)
            ],
        )
        observed_df.drop(*only_observed).write.options(**(options or {})).parquet(
            folder, partitionBy=partition_by
        )
        metrics = observation.get
        counts = (metrics[str(i)] for i in range(len(predicates)))
        report = WriteReport(
            next(counts),
            dict(zip(output_df.columns, counts)),
            dict(zip(conditions, counts)),
        )
        if failures := checks.faults(report):
            raise QualityCheckError(failures, report, folder)
        return {"report": asdict(report), **properties}

    return table.replace_with(write_and_validate, output_df.schema, partition_by)
