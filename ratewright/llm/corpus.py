"""Readers for the Parquet tables of a text corpus, and tokenizer path resolution."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILE_METADATA_FIELDS = ("path", "size", "modification_time")


@dataclass(frozen=True)
class Corpus:
    """A directory containing one ``<name>.parquet`` file or directory per table."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents, with columns ``doc_id``, ``quality`` and ``toxic`` (0 or 1)."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Test items that must be excluded from training, with columns ``item_id`` and ``text``."""
        return self._read("benchmark")

    @property
    def embeddings(self) -> DataFrame:
        """Vectors, with columns ``vec_id`` and ``embedding`` (a numeric array)."""
        return self._read("embeddings")

    @property
    def pages(self) -> DataFrame:
        """Web pages, with columns ``page_id``, ``url`` and raw ``html``."""
        return self._read("pages")

    def version_of(self, name: str) -> str:
        """Return a fingerprint of a table's file paths, sizes and modification times. No data columns are read."""
        file_hashes = self._read(name).select(
            F.xxhash64(
                *[f"_metadata.file_{field}" for field in _FILE_METADATA_FIELDS]
            ).alias("file")
        )
        return "-".join(
            map(
                str, file_hashes.distinct().agg(F.count("*"), F.bit_xor("file")).first()
            )
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
