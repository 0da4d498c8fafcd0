"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory that also contains the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.
See each operator for how it handles null ids, null or empty texts and duplicate rows. No stage
truncates long texts, and every stage returns an empty result for empty input.
"""

import argparse
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratewright.llm.corpus import Corpus, resolve_tokenizer_path
from ratewright.llm.credentials import redact_credentials
from ratewright.llm.decontamination import drop_contaminated
from ratewright.llm.jaccard import drop_near_duplicates
from ratewright.llm.packing import pack_documents
from ratewright.llm.queries import PACKING_TOKENIZER, TOXIC_LEVELS
from ratewright.llm.toxicity import drop_toxic, fit_toxicity
from ratewright.runtime.files import Location
from ratewright.runtime.scratch import (
    clear_scratch,
    resolve_output_dir,
    transient_scratch,
)
from ratewright.runtime.session import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the labelled corpus. Null and empty texts are kept."""
    corpus = Corpus(spark, sf_dir)
    return drop_toxic(
        docs, fit_toxicity(corpus.documents, corpus.labels, toxic_levels=TOXIC_LEVELS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, with the lowest id. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the texts and update ``n_chars``. All rows are kept, and null texts remain null."""
    return redact_credentials(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row (null text as empty) and return each chunk with its ids and position in a sequence."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", filter_toxicity),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def read_stage(spark: SparkSession, output: str, name: str) -> DataFrame | None:
    """Read a stage's saved output, or return None if no write has completed."""
    stage_dir = Location(spark, f"{output}/{name}")
    for attempt in stage_dir.children() if stage_dir.exists() else []:
        if (
            attempt.startswith("rows-")
            and Location(spark, f"{stage_dir}/{attempt}/_SUCCESS").exists()
        ):
            return spark.read.parquet(f"{stage_dir}/{attempt}")
    return None


def record_or_validate_inputs(corpus: Corpus, output: str) -> None:
    """Record the input table versions for a new run, or raise if they have changed for a resumed run."""
    current_versions = {
        name: corpus.version_of(name) for name in ("documents", "labels", "benchmark")
    }
    manifest = Location(corpus.spark, f"{output}/inputs.json")
    if not manifest.exists():
        manifest.create_text(json.dumps(current_versions))
    elif changed := [
        name
        for name, version in json.loads(manifest.read_text()).items()
        if current_versions[name] != version
    ]:
        raise ValueError(
            f"The run in {output} began with other {' and '.join(changed)}; use a new folder"
        )


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents, writing each result as a Parquet table under ``output``.

    Given the same ``output``, an interrupted run resumes after its last completed stage, or raises
    if an input table has changed. Each stage attempt writes to a new subdirectory, so nothing
    is overwritten.
    """
    corpus = Corpus(spark, sf_dir)
    output_dir = resolve_output_dir(spark, output)
    if output:
        record_or_validate_inputs(corpus, output_dir)
    docs = corpus.documents
    for name, stage in STAGES:
        if (stage_df := read_stage(spark, output_dir, name)) is None:
            path = f"{output_dir}/{name}/rows-{uuid.uuid4().hex[:16]}"
            with transient_scratch():
                stage(spark, docs, sf_dir).write.parquet(path)
            stage_df = spark.read.parquet(path)
        docs = stage_df
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline in a dedicated Spark session and print each stage's row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, labels and benchmark as Parquet tables",
    )
    parser.add_argument("--output", required=True, help="folder for a table per stage")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    args = parser.parse_args(argv)
    with build_session(args.master) as spark:
        try:
            run(spark, args.data, args.output)
        finally:
            clear_scratch(spark)
        for name, _ in STAGES:
            print(f"{name}: {read_stage(spark, args.output, name).count()} rows")


if __name__ == "__main__":
    main()
