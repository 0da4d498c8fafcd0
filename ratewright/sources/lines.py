"""Read and write deliveries of headerless UTF-8 text files.

A delivery is a folder with one ``batch_no=<n>`` partition per batch. Files outside such a
partition, or a single file given by its own path, belong to batch 0. Lines are read as plain text
rather than CSV, because quotes in them are literal characters. A single byte order mark (BOM) at
the start of a file is stripped; any other BOM is preserved as part of its line.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.runtime.files import Location

BATCH_PREFIX = "batch_no="
TEXT_SCHEMA = "line string"

_BYTE_ORDER_MARK = "\ufeff"
_MARKED_LINES_PER_FILE = 100_000


def write_lines(lines: DataFrame, folder: str) -> str:
    """Write ``(batch_no, line)`` rows to a new ``folder`` as text partitioned by batch, and return the folder."""
    has_bom = F.col("line").startswith(_BYTE_ORDER_MARK)
    lines.where(~has_bom).select("line", "batch_no").write.partitionBy("batch_no").text(
        folder
    )
    if not (bom_df := lines.where(has_bom)).isEmpty():
        # Write these lines to files with an extra leading BOM, so the first line keeps its own on read.
        chunked_df = bom_df.withColumn(
            "file", F.floor(F.monotonically_increasing_id() / _MARKED_LINES_PER_FILE)
        )
        text = F.concat(
            F.lit(_BYTE_ORDER_MARK), F.array_join(F.collect_list("line"), "\n")
        )
        files_df = (
            chunked_df.groupBy("batch_no", "file").agg(text.alias("text")).drop("file")
        )
        files_df.write.mode("append").option("maxRecordsPerFile", 1).partitionBy(
            "batch_no"
        ).text(folder)
    return folder


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read every line under ``paths`` as ``(batch_no, line)``, including empty and duplicate lines."""
    reader = spark.read.schema(TEXT_SCHEMA).option("recursiveFileLookup", True)
    return _with_batch_no(reader.text([str(path) for path in paths]))


def stream_lines(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Read lines as ``read_lines`` does, but as a stream that picks up new files as they arrive."""
    Location(spark, folder).make_folder()
    reader = spark.readStream.schema(TEXT_SCHEMA).options(
        recursiveFileLookup=True, **options
    )
    return _with_batch_no(reader.text(str(folder)))


def list_batches(spark: SparkSession, folder: str) -> dict[int, list[str]]:
    """Return the paths of each batch in ``folder``, sorted by batch number."""
    batches: dict[int, list[str]] = {}
    for name in Location(spark, folder).children():
        if not name.startswith(("_", ".")):
            batch_no = (
                int(name.removeprefix(BATCH_PREFIX))
                if name.startswith(BATCH_PREFIX)
                else 0
            )
            batches.setdefault(batch_no, []).append(f"{folder}/{name}")
    return dict(sorted(batches.items()))


def register_batches(
    spark: SparkSession, batches: Mapping[int, Sequence[str]], manifest_folder: str
) -> None:
    """Write a checksum manifest for each new batch, and raise if a registered batch's content has changed.

    A registered batch is rescanned only if its file listing has changed. The content checksum is
    independent of line order and of how the lines are split across files.
    """
    manifest_files = {
        batch_no: Location(spark, f"{manifest_folder}/{batch_no}.json")
        for batch_no in batches
    }
    manifests = {
        batch_no: json.loads(file.read_text())
        for batch_no, file in manifest_files.items()
        if file.exists()
    }
    listing_hashes = {
        batch_no: hashlib.sha256(
            repr([Location(spark, path).listing() for path in paths]).encode()
        ).hexdigest()
        for batch_no, paths in batches.items()
    }
    to_scan = [
        batch_no
        for batch_no in batches
        if manifests.get(batch_no, {}).get("files") != listing_hashes[batch_no]
    ]
    if not to_scan:
        return
    checksum = F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64("line").cast("decimal(38, 0)"))
    )
    lines = read_lines(
        spark, *chain.from_iterable(batches[batch_no] for batch_no in to_scan)
    )
    checksums = dict(lines.groupBy("batch_no").agg(checksum).collect())
    if changed := [
        batch_no
        for batch_no in to_scan
        if batch_no in manifests
        and manifests[batch_no]["lines"] != checksums.get(batch_no)
    ]:
        raise ValueError(
            f"Batches {changed} have changed since they were accepted; give new lines a new batch number"
        )
    for batch_no in set(to_scan) - set(manifests):
        manifest_files[batch_no].create_text(
            json.dumps(
                {"files": listing_hashes[batch_no], "lines": checksums.get(batch_no)}
            )
        )


def _with_batch_no(df: DataFrame) -> DataFrame:
    # Partition discovery would fail on a folder that is still empty, so parse the file path instead.
    path = F.col("_metadata.file_path")
    delimiter = f"/{BATCH_PREFIX}"
    batch_no = F.substring_index(F.substring_index(path, delimiter, -1), "/", 1).cast(
        "int"
    )
    return df.select(
        F.when(path.contains(delimiter), batch_no).otherwise(0).alias("batch_no"),
        "line",
    )
