"""Finding and removing benchmark text in training documents, with built-in functions only.

Texts are normalised to words: A to Z are lower-cased, and every ASCII character that is no letter
or digit separates. A *window* is ``window_words`` consecutive words of a benchmark item, or the
whole of a shorter item. The distinct windows are broadcast as a hash table. Each place in a document is
looked up in it, and a hit counts only once the words themselves compare equal. Nothing but hits
is shuffled. A benchmark too large for one broadcast is taken in blocks, at one scan per block.

Odd input: a null or empty text has no words, whether document or item. Repeated items count once.
An item with a null id still hits words but is not listed. Rows with the same ``doc_id`` (which may
be null) and text are one document, and rows that differ in text are judged apart. Texts of any
length are read whole. No documents give no rows, and an empty benchmark hits nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.frames import join_materialized, rewrite_texts, row_key
from ratewright.llm.spans import total_span_length, merge_spans, remove_word_spans
from ratewright.operators.joins import lookup_join, union_by_name
from ratewright.runtime.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 64 << 20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BYTES_PER_ENTRY = 64


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids`` found and the hit ``spans``.

    ``benchmark`` has ``item_id`` and ``text``. A word is hit if it lies in any occurrence of a
    window. Spans count words from 0 and exclude their end.
    """
    windows = _build_benchmark_windows(benchmark, window_words)
    hits = materialize(_find_window_matches(documents, windows, block_bytes))
    # Items are looked up once per document and window, however often the window occurs there.
    seen = hits.select("key", "window").where("window IS NOT NULL").distinct()
    items = lookup_join(
        seen, windows.select("window", "item_id"), "window", "inner", keys_from=hits
    )
    items = items.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    found = merge_spans(
        hits, "key", F.max("n_words").cast("long").alias("n_words")
    ).join(items, "key", "left")
    item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
    return found.select(
        "key.doc_id",
        "n_words",
        total_span_length(F.col("spans")).alias("n_hit"),
        item_ids,
        "spans",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The rows of ``documents``, unchanged and repeats too, in which no window occurs."""
    hits = _find_window_matches(
        documents, _build_benchmark_windows(benchmark, window_words), block_bytes
    ).where(F.col("start").isNotNull())
    return join_materialized(
        documents, row_key(), materialize(hits.select("key").distinct()), "left_anti"
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """All rows of ``documents``, with the hit words cut out of ``text``."""
    hits = _find_window_matches(
        documents, _build_benchmark_windows(benchmark, window_words), block_bytes
    ).where(F.col("start").isNotNull())
    spans = materialize(merge_spans(hits, "key"))
    return rewrite_texts(
        documents,
        row_key(),
        spans,
        lambda text, hit: remove_word_spans(text, hit, _SEPARATORS),
    )


def _words() -> Column:
    folded = F.translate(
        F.coalesce(F.col("text").cast("string"), F.lit("")),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    return F.regexp_extract_all(folded, F.lit(r"[a-z0-9\x{80}-\x{10FFFF}]+"), 0)


def _window_text() -> Column:
    return F.array_join(F.slice("words", F.col("place") + 1, F.col("length")), " ")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select("item_id", _words().alias("words")).where(
        F.size("words") > 0
    )
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    places = items.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length")))
    )
    first_word = F.xxhash64(F.get("words", F.col("place"))).alias("first_word")
    return materialize(
        places.select(
            "item_id", "length", first_word, _window_text().alias("window")
        ).distinct()
    )


def _find_window_matches(
    documents: DataFrame, windows_of_items: DataFrame, block_bytes: int
) -> DataFrame:
    windows = windows_of_items.drop("item_id").distinct()
    size = (
        windows.agg(F.sum(F.octet_length("window") + _BYTES_PER_ENTRY)).first()[0] or 0
    )
    blocks = size // block_bytes + 1
    if blocks == 1:
        return _match_window_block(documents, windows)
    # Storing each block's hits keeps one broadcast in use at a time.
    block_of_window = F.pmod(F.xxhash64("window"), F.lit(blocks))
    return union_by_name(
        materialize(
            _match_window_block(documents, windows.where(block_of_window == block))
        )
        for block in range(blocks)
    )


def _match_window_block(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """A row per occurrence of a window. Rows with a null ``start`` keep the other documents present."""
    # Passing the words through a generator stops the optimiser from splitting a text once per use.
    texts = documents.select(
        row_key().alias("key"), F.explode(F.array(_words())).alias("words")
    )
    places = texts.select(
        "key", "words", F.posexplode_outer("words").alias("place", "word")
    )
    lengths = windows.select("first_word", "length").distinct()
    openings = places.join(
        F.broadcast(lengths), F.xxhash64("word") == F.col("first_word"), "left"
    )
    table = windows.select(F.xxhash64("window").alias("window_hash"), "window")
    own_hash = F.when(
        F.col("place") + F.col("length") <= F.size("words"), F.xxhash64(_window_text())
    )
    probed = openings.join(F.broadcast(table), own_hash == F.col("window_hash"), "left")
    verified = F.col("window").isNotNull() & (F.col("window") == _window_text())
    return probed.where(verified | (F.coalesce("place", F.lit(0)) == 0)).select(
        "key",
        F.size("words").alias("n_words"),
        F.when(verified, F.col("place")).alias("start"),
        F.when(verified, F.col("place") + F.col("length")).alias("end"),
        F.when(verified, F.col("window")).alias("window"),
    )
