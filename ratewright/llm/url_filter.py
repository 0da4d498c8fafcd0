"""Allow or block pages by URL, using a matching rule if there is one and a naive Bayes classifier otherwise.

The *host* runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased.
The *path* continues up to ``?``, ``#`` or the end. Their alphabetic tokens are segmented into words by a unigram
model trained on the page text. Multinomial naive Bayes then sums the word weights into the log odds of blocking.

Work is deduplicated by host and path, or by token, so a host that accounts for a third of the pages
is segmented only once. Rules, word counts and weights are joined as tables and can be of any size.

Edge cases: a null URL, or one without ``://``, has an empty host and path. A URL with no letters in either
is scored with the model's prior and allowed; a URL with even odds is also allowed. URLs and pages are never
truncated. Duplicate URLs count as one training example, but every row gets a verdict. Without blocked training
examples, only rules can block. Empty input gives empty output. Other columns are preserved unless they share
a name with an output column.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.frames import join_materialized
from ratewright.llm.segmentation import WordModel, fit_word_model
from ratewright.operators.joins import lookup_join, union_by_name
from ratewright.runtime.scratch import materialize
from ratewright.runtime.session import repartition_if_small

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"

# Seed keywords for gambling, pornography, illicit pharmacy, advertising, spam and malware hosts.
KEYWORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "roulette"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam", "keygen", "malware", "phishing", "warez"),
)
# Total pseudo-count added to each class, spread according to the overall word distribution.
SMOOTHING_WORDS = 10

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_LETTERS_PATTERN = r"[\p{L}\p{M}]+"
# Page content to skip when extracting words: scripts, styles, tags, character references and hostnames.
_NON_WORD_PATTERNS = (
    r"<s(?:cript|tyle)\b.*?(?:</s(?:cript|tyle)>|$)",
    "<[^<>]*>",
    r"&\w+;",
    r"(?<![\w-])[\w-]++\.\w[\w.-]*+",
)
_PAGE_WORD_PATTERN = f"(?s){'|'.join(_NON_WORD_PATTERNS)}|({_LETTERS_PATTERN})"


@dataclass(frozen=True)
class UrlModel:
    """A word segmentation model, a ``(word, weight)`` table of log likelihood ratios, and the prior log odds."""

    words: WordModel
    weights: DataFrame
    prior: float


def fit_url_model(
    pages: DataFrame, keywords: Sequence[str] = KEYWORDS, label_col: str | None = None
) -> UrlModel:
    """Fit the model on all ``(url, html)`` rows. ``label_col`` holds true to block, false to allow, or null.

    Without labels, a URL is labelled as blocked if its host contains one of the ``keywords`` as a word,
    and as allowed otherwise (McCallum and Nigam, 1999). The model then also learns co-occurring words.
    A URL with conflicting labels is treated as blocked.
    """
    page_words = F.regexp_extract_all(
        F.lower(F.col("html").cast("string")), F.lit(_PAGE_WORD_PATTERN), 1
    )
    word_model = fit_word_model(
        repartition_if_small(pages.select("html")).select(
            F.explode(page_words).alias("word")
        ),
        keywords,
    )

    is_blocked = F.max(
        F.lit(False) if label_col is None else F.col(label_col).cast("boolean")
    ).alias("blocked")
    urls = materialize(_aggregate_by_url(pages, is_blocked).dropna(subset=["blocked"]))
    examples = _segment_urls(urls, word_model)
    if label_col is None:
        examples = examples.withColumn(
            "blocked", F.exists("host_words", lambda word: word.isin(*keywords))
        )
    else:
        examples = examples.join(urls.select("key", "blocked"), "key")
    return UrlModel(word_model, *_fit_naive_bayes(examples))


def with_url_verdicts(pages: DataFrame, model: UrlModel, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``host_words`` and ``block_score`` (log odds) to every row.

    ``rules`` follows ``RULES_SCHEMA``. A rule matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest match (host plus path) takes precedence, and ties resolve to block. ``rule`` is
    that rule's host and path, or null if the verdict comes from the model. Rules containing nulls are ignored.
    """
    return join_materialized(
        pages.withColumns(_parts()), _url_key(), _compute_verdicts(pages, model, rules)
    )


def drop_blocked(pages: DataFrame, model: UrlModel, rules: DataFrame) -> DataFrame:
    """Return the rows of ``pages`` that ``with_url_verdicts`` allows, unchanged."""
    blocked_keys = materialize(
        _compute_verdicts(pages, model, rules)
        .where(F.col("verdict") == BLOCK)
        .select("key")
    )
    return join_materialized(pages, _url_key(), blocked_keys, "left_anti")


def _parts() -> dict[str, Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def _url_key() -> Column:
    return F.unhex(F.sha2(F.concat(*_parts().values()), 256))


def _aggregate_by_url(pages: DataFrame, agg_expr: Column) -> DataFrame:
    group_cols = {"key": _url_key(), **_parts()}
    return pages.groupBy(*[expr.alias(name) for name, expr in group_cols.items()]).agg(
        agg_expr
    )


def _segment_urls(urls: DataFrame, model: WordModel) -> DataFrame:
    """Return ``(key, host_words, words)`` for each URL with letters; ``words`` lists host words, then path words."""
    host_tokens, path_tokens = (
        F.regexp_extract_all(F.lower(part), F.lit(_LETTERS_PATTERN), 0)
        for part in ("host", "path")
    )
    tokens = urls.select(
        "key",
        F.size(host_tokens).alias("n_of_host"),
        F.concat(host_tokens, path_tokens).alias("names"),
    )
    tokens = tokens.select(
        "key", "n_of_host", F.posexplode("names").alias("place", "name")
    )

    def collect_in_order(condition: Column) -> Column:
        return F.flatten(
            F.sort_array(F.collect_list(F.when(condition, F.struct("place", "words"))))[
                "words"
            ]
        )

    grouped = lookup_join(tokens, materialize(model.segment(tokens)), "name").groupBy(
        "key"
    )
    return grouped.agg(
        collect_in_order(F.expr("place < n_of_host")).alias("host_words"),
        collect_in_order(F.lit(True)).alias("words"),
    )


def _fit_naive_bayes(examples: DataFrame) -> tuple[DataFrame, float]:
    """Fit word weights and the prior from ``(words, blocked)``. A null sentinel word is appended to count examples."""
    occurrences = examples.select(
        "blocked", F.explode(F.array_append("words", F.lit(None))).alias("word")
    )
    count_exprs = F.count_if("blocked").alias(BLOCK), F.count_if(
        ~F.col("blocked")
    ).alias(ALLOW)
    counts = materialize(occurrences.groupBy("word").agg(*count_exprs))
    totals = {
        is_word: class_totals
        for is_word, *class_totals in counts.groupBy(F.isnotnull("word"))
        .sum(BLOCK, ALLOW)
        .collect()
    }
    (n_blocked, n_allowed), n_words = totals.get(False, (0, 0)), dict(
        zip((BLOCK, ALLOW), totals.get(True, (0, 0)))
    )

    # Add-one smoothing would bias every rare word towards the minority class.
    pseudo_count = (
        SMOOTHING_WORDS * (F.col(BLOCK) + F.col(ALLOW)) / max(sum(n_words.values()), 1)
    )
    block_likelihood, allow_likelihood = (
        (F.col(name) + pseudo_count) / (n + SMOOTHING_WORDS)
        for name, n in n_words.items()
    )
    weights = counts.dropna().select(
        "word", F.log(block_likelihood / allow_likelihood).alias("weight")
    )
    return weights, math.log((n_blocked + 1) / (n_allowed + 1))


def _compute_verdicts(pages: DataFrame, model: UrlModel, rules: DataFrame) -> DataFrame:
    urls = materialize(
        _aggregate_by_url(pages, F.count("*")).select("key", "host", "path")
    )
    segmented = _segment_urls(urls, model.words).selectExpr(
        "key", "host_words", "posexplode(words) AS (place, word)"
    )
    words = materialize(
        segmented.withColumn(
            "host_words", F.when(F.col("place") == 0, F.col("host_words"))
        )
    )
    evidence = union_by_name(
        [
            urls.select("key"),
            lookup_join(words, model.weights, "word"),
            _match_rules(urls, rules),
        ]
    )
    # Sum as decimals so that the score does not depend on row order.
    score = model.prior + F.zeroifnull(
        F.sum(F.col("weight").cast("decimal(16, 12)"))
    ).cast("double")
    scored = evidence.groupBy("key").agg(
        F.max("fit").alias("fit"),
        F.max("host_words").alias("host_words"),
        score.alias("block_score"),
    )
    model_verdict = F.when(
        F.isnotnull("host_words") & (F.col("block_score") > 0), BLOCK
    ).otherwise(ALLOW)
    return materialize(
        scored.select(
            "key",
            "fit.rule",
            F.coalesce("fit.verdict", model_verdict).alias("verdict"),
            F.concat_ws(" ", "host_words").alias("host_words"),
            "block_score",
        )
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(key, fit)`` for every rule that matches a URL. The maximum ``fit`` takes precedence."""
    domain = F.translate("host", ascii_uppercase, ascii_lowercase)
    rules = (
        rules.select("verdict", domain.alias("domain"), F.col("path").alias("prefix"))
        .dropna()
        .distinct()
    )
    is_invalid = ~F.col("verdict").isin(ALLOW, BLOCK)
    max_dots, n_invalid = rules.agg(
        F.max(F.regexp_count("domain", F.lit(r"\."))), F.count_if(is_invalid)
    ).first()
    if n_invalid:
        raise ValueError(f"The verdict of a rule must be {ALLOW} or {BLOCK}")
    domains = F.array_distinct(
        F.array(
            *[
                F.substring_index("host", ".", -1 - n)
                for n in range((max_dots or 0) + 1)
            ]
        )
    )
    candidates = lookup_join(
        urls.select("key", "path", F.explode(domains).alias("domain")),
        rules,
        "domain",
        "inner",
    )
    rule = F.concat("domain", "prefix")
    rule_match = F.struct(F.length(rule).alias("length"), "verdict", rule.alias("rule"))
    return candidates.where(F.startswith("path", "prefix")).select(
        "key", rule_match.alias("fit")
    )
