"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ratewright.queries import (
    collaborative,
    evaluation,
    exploration,
    live,
    loading,
    modelling,
    profiling,
    publishing,
    recommending,
    splitting,
)

_TOPICS = (
    loading,
    profiling,
    splitting,
    exploration,
    modelling,
    evaluation,
    publishing,
    recommending,
    collaborative,
    live,
)


@dataclass(frozen=True)
class Query:
    """A registered query and its optional DuckDB reference SQL."""

    name: str
    topic: str
    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def publishes(self) -> bool:
        """Whether the query writes tables to an ``output`` directory."""
        return "output" in inspect.signature(self.run).parameters


QUERIES = {
    name: Query(
        name,
        module.__name__.rpartition(".")[2],
        member,
        getattr(module, f"{name.upper()}_SQL", None),
    )
    for module in _TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and not name.startswith("_")
    and "data_dir" in inspect.signature(member).parameters
}
