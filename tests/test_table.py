import pytest
from pyspark.errors import AnalysisException

from ratewright.functions.statistics import sums
from ratewright.sources import table as table_module
from ratewright.sources.export import FORMATS, read_results, write_results
from ratewright.sources.table import KeyedTable, Table
from tests.support import assert_rows, stopped_at_commit

SCHEMA = "key string, n bigint"


def summed(rows):
    return rows.groupBy("key").agg(*sums("n"))


def test_reading_missing_table_raises(spark, tmp_path):
    assert not Table(spark, tmp_path).exists()
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_replace_is_atomic_and_preserves_previous_versions(spark, frame, tmp_path):
    table = Table(spark, tmp_path / "counts")
    first_version_df = table.replace(frame([("a", 1)], SCHEMA))
    with stopped_at_commit("counts", 2):
        table.replace(frame([("b", 2)], SCHEMA))
    assert_rows(table.read(), [("a", 1)])
    assert_rows(table.replace(frame([("c", 3)], SCHEMA)), [("c", 3)])
    assert_rows(first_version_df, [("a", 1)])


def test_reads_single_partition(spark, frame, tmp_path):
    stored_df = Table(spark, tmp_path).replace(
        frame([("a", 1), ("b", 2)], SCHEMA), "key", note="two keys"
    )
    assert stored_df.columns == ["key", "n"]
    (partition_dir,) = tmp_path.glob("*/key=b")
    assert_rows(spark.read.parquet(str(partition_dir)), [(2,)])
    snapshot = Table(spark, tmp_path).snapshot()
    assert_rows(snapshot.partition("b", "n"), [(2,)])
    assert snapshot.partition("absent", "n").isEmpty()
    assert snapshot.properties == {"note": "two keys"}


def test_upsert_is_idempotent_across_out_of_order_batches_and_compactions(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MIN_PARTS_TO_COMPACT", 3)
    batch_df = frame([("a", 1), ("a", 1), (None, 5)], SCHEMA)
    for batch_id in (5, 1, 3, 1, 2, 5, 4, 3):
        KeyedTable(spark, tmp_path, summed).upsert(batch_df, batch_id)
    table = KeyedTable(spark, tmp_path, summed)
    assert_rows(table.read(), [("a", 10), (None, 25)])
    assert [batch_id for batch_id in range(7) if table.has_batch(batch_id)] == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert len(table.read().inputFiles()) == 1


def test_unkeyed_read_raises_until_pending_upserts_are_compacted(
    spark, frame, tmp_path
):
    table = KeyedTable(spark, tmp_path, summed)
    for batch_id in (0, 1):
        table.upsert(frame([("a", 1)], SCHEMA), batch_id)
    with pytest.raises(ValueError, match="pending upserts"):
        Table(spark, tmp_path).read()
    table.compact()
    assert_rows(Table(spark, tmp_path).read(), [("a", 2)])


def test_append_rejects_schema_mismatch(spark, frame, tmp_path):
    table = Table(spark, tmp_path)
    table.append(frame([("a", 1)], SCHEMA), 0)
    with pytest.raises(ValueError, match="holds"):
        table.append(frame([("a", 1)], "key string, n int"), 1)


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_preserves_rows(spark, frame, tmp_path, file_format):
    texts = [
        None,
        "",
        " padded ",
        '"unbalanced',
        "back\\slash\\",
        "a,b\tc",
        "two\nlines",
        "#🎬",
    ]
    rows = [
        (text, 0.1 + i, [1.5, None] if text else None) for i, text in enumerate(texts)
    ] + [("x", None, [])]
    df = frame(rows, "text string, number double, values array<double>")
    export_dir = str(tmp_path / "export")
    write_results(df, export_dir, file_format)
    assert_rows(
        read_results(spark, export_dir, df.schema, file_format), rows, tolerance=0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_results(df, export_dir, file_format)
