"""A sparse matrix that supports transposition and splitting its rows into chunks of bounded size."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewright.operators.joins import (
    HOT_KEY_ROWS,
    find_skewed_keys,
    lookup_join,
    union_by_name,
)
from ratewright.operators.ranking import with_row_number
from ratewright.runtime.scratch import materialize

CELLS_PER_CHUNK = 256


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix in coordinate format: ``cells`` holds at most one ``(row, column, value)`` per pair of non-null ids.

    ``pieces`` scans the cells several times, so they should be materialized or cheap to compute.
    """

    cells: DataFrame

    @classmethod
    def from_cells(
        cls, cells: DataFrame, row: str, column: str, value: str
    ) -> "SparseMatrix":
        """Build a matrix from a long-format DataFrame."""
        return cls(cells.select(row, column, value).toDF("row", "column", "value"))

    @classmethod
    def from_lists(
        cls, df: DataFrame, row: str, columns: str, values: str
    ) -> "SparseMatrix":
        """Build a matrix from whole rows or row chunks stored as parallel arrays of column ids and values."""
        return cls(
            df.select(row, F.inline(F.arrays_zip(columns, values))).toDF(
                "row", "column", "value"
            )
        )

    def transposed(self) -> "SparseMatrix":
        """Return the transpose. No shuffle happens until ``pieces`` is called."""
        return replace(
            self,
            cells=self.cells.select("column", "row", "value").toDF(
                "row", "column", "value"
            ),
        )

    def pieces(
        self, chunk_size: int = CELLS_PER_CHUNK, cells_per_task: int = HOT_KEY_ROWS
    ) -> DataFrame:
        """Return ``(row, piece_no, columns, values, n_cells)``: each row sorted by column, in chunks of ``chunk_size``.

        Chunks are numbered from 1, and only a row's last chunk may be shorter. A short row is sorted, chunked
        and aggregated after a single shuffle. A row with more than about ``cells_per_task`` cells is
        range-partitioned by column for numbering, so that no task sorts or holds all of it.
        """
        if chunk_size < 1:
            raise ValueError("A piece needs at least one cell")
        long_rows = materialize(
            find_skewed_keys(self.cells, ["row"], cells_per_task).select("row")
        )
        position = F.row_number().over(Window.partitionBy("row").orderBy("column"))
        numbered_dfs = [
            lookup_join(self.cells, long_rows, "row", "left_anti").withColumn(
                "place", position
            )
        ]
        if not long_rows.isEmpty():
            numbered_dfs.append(
                with_row_number(
                    lookup_join(self.cells, long_rows, "row", "left_semi"),
                    ["column"],
                    by=["row"],
                )
            )
        return union_by_name(
            _collect_cell_chunks(cells, chunk_size) for cells in numbered_dfs
        )


def _collect_cell_chunks(cells: DataFrame, chunk_size: int) -> DataFrame:
    return (
        cells.groupBy(
            "row", F.expr(f"int((place - 1) div {chunk_size} + 1) AS piece_no")
        )
        .agg(F.sort_array(F.collect_list(F.struct("column", "value"))).alias("cells"))
        .selectExpr(
            "row",
            "piece_no",
            "cells.column AS columns",
            "cells.value AS values",
            "size(cells) AS n_cells",
        )
    )
