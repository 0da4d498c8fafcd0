"""A sparse matrix stored as square tiles, which can be transposed without a shuffle.

A tile holds the cells of ``side`` consecutive rows and columns, and empty tiles are not stored. Long rows
and columns are therefore split across tiles, and no tile exceeds ``side`` squared cells.
Tiles are densest when row and column ids are contiguous and assigned in descending order of cell count.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.operators.matrix import SparseMatrix

TILE_SIZE = 256

_AXES = ("row", "column")


@dataclass(frozen=True)
class TiledMatrix:
    """A block matrix whose ``tiles`` hold ``(row_block, column_block, cells)``. ``side`` is a power of two.

    ``cells`` lists ``(row, column, value)`` in row-major order, with indices relative to the tile's origin.
    """

    tiles: DataFrame
    side: int = TILE_SIZE

    @classmethod
    def of(cls, matrix: SparseMatrix, side: int = TILE_SIZE) -> "TiledMatrix":
        """Group the cells of a matrix with integer ids into tiles, in one shuffle."""
        if side < 1 or side.bit_count() > 1:
            raise ValueError(f"The side of a tile must be a power of two, not {side}")
        ids = {axis: F.col(axis).cast("bigint") for axis in _AXES}
        blocks = [
            F.shiftright(id_col, side.bit_length() - 1).alias(f"{axis}_block")
            for axis, id_col in ids.items()
        ]
        cell = F.struct(
            *[
                id_col.bitwiseAND(side - 1).cast("int").alias(axis)
                for axis, id_col in ids.items()
            ],
            "value",
        )
        return cls(
            matrix.cells.groupBy(*blocks).agg(
                F.sort_array(F.collect_list(cell)).alias("cells")
            ),
            side,
        )

    def transposed(self) -> "TiledMatrix":
        """Return the transpose. Each tile is transposed within its partition."""

        def transpose_cell(cell: Column) -> Column:
            return F.struct(
                cell["column"].alias("row"),
                cell["row"].alias("column"),
                cell["value"].alias("value"),
            )

        tiles = self.tiles.select(
            "column_block",
            "row_block",
            F.sort_array(F.transform("cells", transpose_cell)),
        )
        return replace(self, tiles=tiles.toDF("row_block", "column_block", "cells"))

    def untiled(self) -> SparseMatrix:
        """Explode the tiles into a ``SparseMatrix`` with one row per cell."""
        ids = [
            (F.col(f"{axis}_block") * self.side + F.col(axis)).alias(axis)
            for axis in _AXES
        ]
        return SparseMatrix(
            self.tiles.select("row_block", "column_block", F.inline("cells")).select(
                *ids, "value"
            )
        )

    def window(self, rows: range, columns: range) -> SparseMatrix:
        """Return the submatrix for contiguous row and column ranges. Only the overlapping tiles are exploded."""
        if rows.step != 1 or columns.step != 1:
            raise ValueError("A window's rows and columns must be consecutive")
        tile_filter = F.lit(True)
        cell_filter = F.lit(True)
        for axis, id_range in zip(_AXES, (rows, columns), strict=True):
            tile_filter &= F.col(f"{axis}_block").between(
                id_range.start // self.side, (id_range.stop - 1) // self.side
            )
            cell_filter &= F.col(axis).between(id_range.start, id_range.stop - 1)
        return SparseMatrix(
            replace(self, tiles=self.tiles.where(tile_filter))
            .untiled()
            .cells.where(cell_filter)
        )

    def density(self, n_rows: int, n_columns: int) -> Column:
        """Return each tile's fraction of populated cells, assuming zero-based ids. Trailing tiles may be smaller."""
        height, width = (
            F.least(F.lit(self.side), size - F.col(f"{axis}_block") * self.side)
            for axis, size in zip(_AXES, (n_rows, n_columns), strict=True)
        )
        return F.size("cells") / (height * width)
