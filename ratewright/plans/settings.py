"""Split and tuning configuration for a run, persisted alongside its output."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import SparkSession

from ratewright.operators.holdout import HOLDOUT_FRACTION, DEFAULT_SEED
from ratewright.plans.tuning import COARSE_GRID, FINE_GRID
from ratewright.runtime.files import Location


@dataclass(frozen=True)
class RunSettings:
    """Seed and fraction for both holdout splits, and ascending penalty grids for the movie and full models."""

    seed: int = DEFAULT_SEED
    share: Fraction = HOLDOUT_FRACTION
    movie_grid: Sequence[float] = COARSE_GRID
    full_grid: Sequence[float] = FINE_GRID

    def __post_init__(self):
        if not 0 < self.share < 1:
            raise ValueError(
                f"The share to hold out must lie between 0 and 1, not {self.share}"
            )
        for grid in (self.movie_grid, self.full_grid):
            if (
                not grid
                or list(grid) != sorted(set(grid))
                or not all(0 <= lam < math.inf for lam in grid)
            ):
                raise ValueError(
                    f"A grid must list ascending penalties of 0 or more, not {grid}"
                )

    def record(self, spark: SparkSession, output: str) -> None:
        """Write ``settings.json`` for a new run, or raise ``ValueError`` if an existing run's settings differ."""
        settings = {"seed": self.seed, "share": str(Fraction(str(self.share)))}
        settings |= {
            "movie_grid": list(self.movie_grid),
            "full_grid": list(self.full_grid),
        }
        path = Location(spark, f"{output}/settings.json")
        if not path.exists():
            path.create_text(json.dumps(settings))
        elif changed := [
            name
            for name, value in json.loads(path.read_text()).items()
            if settings[name] != value
        ]:
            raise ValueError(
                f"The run in {output} began with another {' and '.join(changed)}; use a new folder"
            )
