"""Queries that apply each corpus operator to a full table, as functions of ``(spark, data_dir)``.

They return compact results that are easy to compare. Call the operators directly for full texts, ids and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.llm import (
    credentials,
    decontamination,
    embedding_dedup,
    html_extraction,
    jaccard,
    lexical_search,
    licenses,
    packing,
    passages,
    token_counts,
    toxicity,
    url_filter,
)
from ratewright.llm.corpus import Corpus, resolve_tokenizer_path
from ratewright.llm.license_templates import FAMILY_NAMES, NAME
from ratewright.llm.tokenizing import tokenize_into_chunks
from ratewright.operators.grids import create_literal_table
from ratewright.runtime.session import repartition_if_small

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOXIC_LEVELS = 2
# Default URL rules as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_FOLDED_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_FOLDED_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
# Transitive closure over the nodes in ``ids``. ``links`` must list each edge in both directions.
_REACH_SQL = "reach(id, root) AS (SELECT id, id FROM ids UNION SELECT b, root FROM reach JOIN links ON a = id)"


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_chunks(
        _load_texts(spark, data_dir),
        tokenizer_path,
        packing.SEQUENCE_TOKENS,
        packing.EOS_ID,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 = clean, 1 = mild, 2 = severe) and whether it is toxic."""
    corpus = Corpus(spark, data_dir)
    model = toxicity.fit_toxicity(
        corpus.documents, corpus.labels, toxic_levels=TOXIC_LEVELS
    )
    return toxicity.with_toxicity(_load_texts(spark, data_dir), model).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark n-gram, and summarize the matching items."""
    contamination = decontamination.find_contamination(
        _load_texts(spark, data_dir), Corpus(spark, data_dir).benchmark
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            _join_with_commas(F.sort_array(F.col("item_ids").cast("array<string>"))),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
    windows AS (SELECT item_id, n, unnest([array_to_string(words[i + 1:i + n], ' ')
                                           FOR i IN range(len(words) - n + 1)]) AS phrase FROM items WHERE n > 0),
    places AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts),
    phrases AS (SELECT doc_id, place, array_to_string(ahead[:n], ' ') AS phrase
                FROM (SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place
                                                 ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead FROM places)
                JOIN (SELECT DISTINCT n FROM windows) ON n <= len(ahead)),
    hits AS (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS word
             FROM phrases JOIN windows USING (phrase))
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""


def credential_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize credential findings per document: counts and a digest of the strong findings, and the spans of all."""

    def format_findings(findings: Column) -> Column:
        return _join_with_commas(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding["kind"], finding["start"], finding["end"]
                ),
            )
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return credentials.with_credentials(_load_texts(spark, data_dir)).select(
        "doc_id",
        *[count_findings(rule.kind) for rule in credentials.RULES if not rule.weak],
        F.sha2(
            format_findings(F.filter("findings", lambda finding: ~finding["weak"])), 256
        ).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.95, its connected component and whether it is kept."""
    return embedding_dedup.find_embedding_duplicates(Corpus(spark, data_dir).embeddings)


EMBEDDING_GROUPS_SQL = f"""
    WITH RECURSIVE ids AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
    usable AS MATERIALIZED (FROM ids WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector])
                                       AND list_bool_or([x != 0 FOR x IN vector])),
    links AS (SELECT l.id AS a, r.id AS b FROM usable l JOIN usable r ON l.id != r.id
              WHERE list_cosine_similarity(l.vector, r.vector) >= 0.95),
    {_REACH_SQL}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, min(root) AS component_id,
           id = min(root) AS kept
    FROM reach GROUP BY id"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize licenses per document: the positions of license family names and the labels of all matching templates."""

    def format_labels(matches_col: str) -> Column:
        return _join_with_commas(
            F.sort_array(F.array_distinct(F.col(matches_col)["label"]))
        )

    name_matches = F.filter(
        "licenses",
        lambda match: (match["evidence"] == NAME) & match["label"].isin(*FAMILY_NAMES),
    )
    scanned = licenses.with_licenses(_load_texts(spark, data_dir)).withColumn(
        "names", name_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        format_labels("names").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        F.col("license_score").alias("score"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and neighbor count at Jaccard similarity >= 0.8 over five-word shingles."""
    return jaccard.jaccard_join(Corpus(spark, data_dir).documents)


JACCARD_GROUPS_SQL = rf"""
    WITH RECURSIVE ids AS (
        SELECT doc_id AS id, regexp_extract_all({_FOLDED_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    places AS (SELECT id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM ids),
    shingles AS (
        SELECT DISTINCT id, string_agg(word, ' ') OVER (PARTITION BY id ORDER BY place
                                                        ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM places QUALIFY place <= greatest(n_words - 5, 0)),
    postings AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM shingles),
    links AS (SELECT l.id AS a, r.id AS b FROM postings l JOIN postings r USING (shingle) WHERE l.id != r.id
              GROUP BY l.id, r.id, l.n, r.n HAVING 100 * count(*) >= 80 * (l.n + r.n - count(*))),
    {_REACH_SQL}
    SELECT id AS doc_id, (SELECT count(*) FROM shingles s WHERE s.id = reach.id) AS n_shingles,
           min(root) AS component_id, (SELECT count(*) FROM links WHERE a = id) AS n_links
    FROM reach GROUP BY id"""


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, with boilerplate removed and one line per block."""
    pages = Corpus(spark, data_dir).pages
    extracted = html_extraction.with_main_text(
        repartition_if_small(pages), html_extraction.fit_block_labeller(pages)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation into vocabulary pieces."""
    model_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return token_counts.with_token_counts(
        _load_texts(spark, data_dir), model_path
    ).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return passages.find_passages(Corpus(spark, data_dir).documents)


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    corpus = Corpus(spark, data_dir)
    return lexical_search.rank_documents(corpus.documents, corpus.benchmark)


RANKED_SEARCH_SQL = f"""
    WITH postings AS (SELECT doc_id, term, count(*) AS tf
                      FROM (SELECT doc_id, unnest({_WORDS_SQL}) AS term FROM documents) GROUP BY doc_id, term),
    lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
    corpus AS (SELECT count(*) AS n_documents, sum(n) AS all_terms FROM lengths),
    weights AS (SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
                FROM postings, corpus GROUP BY term, n_documents),
    factors AS (SELECT doc_id, 100 - 25 + 25 * n * n_documents // all_terms AS m FROM lengths, corpus),
    scores AS (SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
               FROM (SELECT item_id, unnest({_WORDS_SQL}) AS term FROM benchmark)
               JOIN postings USING (term) JOIN weights USING (term) JOIN factors USING (doc_id)
               GROUP BY item_id, doc_id)
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 20"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to a model of the words in its URL."""
    pages = Corpus(spark, data_dir).pages
    rules = create_literal_table(spark, URL_RULES, url_filter.RULES_SCHEMA)
    model = url_filter.fit_url_model(pages)
    return url_filter.with_url_verdicts(
        pages.select("page_id", "url"), model, rules
    ).drop("url")


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    )


def _join_with_commas(strings: Column) -> Column:
    return F.array_join(strings, ",")
