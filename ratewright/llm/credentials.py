"""Detect and redact leaked credentials using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and the endpoint they give access to.
Strong patterns are specific enough to report on their own. The others are *weak*, such as a user name,
a short password or a URL. A weak candidate is reported only if an interval join finds a complementary
part nearby in the same scope: a secret needs an identifier or an endpoint, and those need a secret.
Blank lines and section headers such as ``[staging]`` end a scope.

Edge cases: null or empty text has no findings. Rows with the same ``doc_id`` (which may be
null) and text get the same findings, and rows with different text are scanned separately. Texts
are never truncated, and empty input produces empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.llm.frames import join_materialized, rewrite_texts, row_key
from ratewright.llm.spans import evaluate_once, merge_spans, replace_byte_spans
from ratewright.runtime.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE_CHARS = 200
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class CredentialRule:
    """A detection rule for one kind of credential part.

    Matches are leftmost and non-overlapping, and are dropped unless they also match the ``must_hold`` regex.
    ``clues`` is an optional substring prefilter: texts that contain none of them are skipped.
    """

    kind: str
    role: str
    pattern: str
    clues: Sequence[str] = ()
    must_hold: str = ""
    weak: bool = False


_IS = r"""["']?\x20*[:=]\x20*["']?"""
_SIGNS = (":", "=")
_VALUE_CHAR_PATTERN = r"""[^\s"',;<>]"""
_MIXED_CHARS_PATTERN = "^(?=.*[0-9])(?=.*[a-z])(?=.+[A-Z])"
_ACCOUNT_KEY_PATTERN = "(?i:user(?:_?name|_?id)?|uid|login|account(?:_?name|_?s?id)?|(?:client|app|key)_?id)"
_PASSWORD_KEY_PATTERN = "(?i:password|passwd|passphrase|pwd|secret|token|_key)"
_HOST_KEY_PATTERN = "(?i:host(?:_?name)?|server|endpoint)"

# Default detection rules. Their order breaks ties between findings with the same start offset.
RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_IS}[A-Za-z0-9+/_.=-]+",
        _SIGNS,
        must_hold=r"""^[^:=]*[:=][\x20"']*+.{12}""",
    ),
    CredentialRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", ("AKIA",)),
    CredentialRule("hex", SECRET, r"[0-9a-f]{16,}"),
    CredentialRule(
        "password",
        SECRET,
        rf"{_PASSWORD_KEY_PATTERN}{_IS}{_VALUE_CHAR_PATTERN}{{4,}}",
        _SIGNS,
        weak=True,
    ),
    CredentialRule("url_login", SECRET, r"://[^\s/:@]+:[^\s/@]+@", ("://",), weak=True),
    CredentialRule(
        "opaque",
        SECRET,
        r"[A-Za-z0-9+/_-]{24,}={0,2}",
        tuple(digits),
        _MIXED_CHARS_PATTERN,
        weak=True,
    ),
    CredentialRule(
        "account",
        IDENTIFIER,
        rf"{_ACCOUNT_KEY_PATTERN}{_IS}{_VALUE_CHAR_PATTERN}{{2,}}",
        _SIGNS,
        weak=True,
    ),
    CredentialRule(
        "url",
        ENDPOINT,
        rf"(?<![A-Za-z0-9])[a-z][a-z0-9+]{{1,15}}://{_VALUE_CHAR_PATTERN}+",
        ("://",),
        weak=True,
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        rf"{_HOST_KEY_PATTERN}{_IS}[A-Za-z0-9][A-Za-z0-9.:/-]{{2,}}",
        _SIGNS,
        weak=True,
    ),
)
_SCOPE_END_RULE = CredentialRule(
    "scope_end", "", r"\n[\x20\t\r]*(?=\n|\[[^\]\n]{1,80}\][\x20\t\r]*\n)"
)


def with_credentials(
    documents: DataFrame,
    rules: Sequence[CredentialRule] = RULES,
    max_distance: int = MAX_LINK_DISTANCE_CHARS,
) -> DataFrame:
    """Add a ``findings`` array of ``(start, end, kind, role, weak, linked)``, sorted by start and then rule.

    Offsets are zero-based, end-exclusive and measured in code points. ``linked`` is true if a complementary
    part is within ``max_distance`` characters in the same scope, which is required for weak findings.
    """
    finding = F.struct("start", "end", "kind", "role", "weak", "linked").alias(
        "finding"
    )
    sorted_findings = F.sort_array(F.collect_list(F.struct("start", "rule", finding)))[
        "finding"
    ]
    findings = materialize(
        _detect_credentials(documents, rules, max_distance)
        .groupBy("key")
        .agg(sorted_findings.alias("findings"))
    )
    return join_materialized(documents, row_key(), findings).withColumn(
        "findings", F.coalesce("findings", F.array())
    )


def redact_credentials(
    documents: DataFrame,
    rules: Sequence[CredentialRule] = RULES,
    max_distance: int = MAX_LINK_DISTANCE_CHARS,
    replacement: str = REDACTED,
) -> DataFrame:
    """Return all rows of ``documents``, substituting ``replacement`` for each run of overlapping findings."""
    findings = _detect_credentials(documents, rules, max_distance).selectExpr(
        "key", "byte_start AS start", "byte_end AS end"
    )
    spans = materialize(merge_spans(findings, "key"))
    return rewrite_texts(
        documents,
        row_key(),
        spans,
        lambda text, byte_spans: replace_byte_spans(text, byte_spans, replacement),
    )


def _detect_credentials(
    documents: DataFrame, rules: Sequence[CredentialRule], max_distance: int
) -> DataFrame:
    if max_distance < 1:
        raise ValueError("The reach must be at least one character")
    parts = materialize(_parts(documents, rules))
    linked = _find_linked_parts(parts, max_distance).withColumn("linked", F.lit(True))
    flagged_parts = parts.join(linked, ["key", "rule", "start"], "left").fillna(
        {"linked": False}
    )
    return flagged_parts.where(F.col("linked") | ~F.col("weak"))


def _parts(documents: DataFrame, rules: Sequence[CredentialRule]) -> DataFrame:
    """Return candidate parts with their offsets and scope, excluding weak matches contained in a strong one."""
    # Skip texts with neither a strong match nor a possible secret, since they cannot produce findings.
    trigger_rules = [rule for rule in rules if rule.role == SECRET or not rule.weak]
    has_trigger = reduce(
        or_,
        [
            _passes_prefilter(rule) & F.col("text").rlike(rule.pattern)
            for rule in trigger_rules
        ],
        F.lit(False),
    )
    texts = documents.select(
        row_key().alias("key"), F.col("text").cast("string")
    ).where(has_trigger)
    deltas = F.concat(
        *[
            _match_offset_deltas(rule, rule_index)
            for rule_index, rule in enumerate([*rules, _SCOPE_END_RULE])
        ]
    )
    matches = texts.select("key", F.inline(deltas)).distinct().repartition("key")

    cumulative_window = (
        Window.partitionBy("key", "rule")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = (
        matches.withColumns(
            {
                "end": F.sum("advance").over(cumulative_window),
                "byte_end": F.sum("byte_advance").over(cumulative_window),
            }
        )
        .withColumns(
            {
                "start": F.col("end") - F.col("length"),
                "byte_start": F.col("byte_end") - F.col("n_bytes"),
            }
        )
        .where("accepted")
    )
    document_window = Window.partitionBy("key").orderBy("start")
    is_scope_end = F.col("kind") == _SCOPE_END_RULE.kind
    max_strong_end = F.max(
        F.when(~F.col("weak") & ~is_scope_end, F.col("end")).otherwise(0)
    ).over(document_window)
    scoped = with_offsets.withColumns(
        {
            "scope": F.count_if(is_scope_end).over(document_window),
            "strong_until": max_strong_end,
        }
    )
    return scoped.where(
        ~is_scope_end & (~F.col("weak") | (F.col("end") > F.col("strong_until")))
    ).select(
        "key",
        "scope",
        "rule",
        "kind",
        "role",
        "weak",
        "start",
        "end",
        "byte_start",
        "byte_end",
    )


def _match_offset_deltas(rule: CredentialRule, rule_index: int) -> Column:
    """Return one struct per match, with its end offset relative to the end of the previous match.

    Spark has no function that returns all match offsets, so the caller derives them by summing these deltas.
    """

    def build_delta(pair: Column, ordinal: Column) -> Column:
        match, gap = pair["match"], pair["gap"]
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.role).alias("role"),
            F.lit(rule.weak).alias("weak"),
            ordinal.alias("ordinal"),
            match.rlike(rule.must_hold).alias("accepted"),
            F.length(match).alias("length"),
            F.octet_length(match).alias("n_bytes"),
            (F.length(gap) + F.length(match)).alias("advance"),
            (F.octet_length(gap) + F.octet_length(match)).alias("byte_advance"),
        )

    def build_deltas(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0,
            F.slice(F.split("text", rule.pattern), 1, F.size(matches)),
        )
        return F.transform(
            F.arrays_zip(
                matches.alias("match"), F.coalesce(gaps, matches).alias("gap")
            ),
            build_delta,
        )

    all_matches = F.when(
        _passes_prefilter(rule), F.regexp_extract_all("text", F.lit(rule.pattern), 0)
    ).otherwise(F.array())
    return evaluate_once(all_matches, build_deltas)


def _passes_prefilter(rule: CredentialRule) -> Column:
    return reduce(or_, map(F.col("text").contains, rule.clues), F.lit(not rule.clues))


def _find_linked_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Return the parts that have a complementary part within ``max_distance`` characters.

    This is a binned range join: offsets are split into bins of width ``max_distance`` and parts are compared
    only within a bin. Few parts fit in one bin, so the join stays linear in the number of parts per text.
    """

    def explode_bins(margin: int) -> DataFrame:
        first_bin = F.floor((F.col("start") - margin) / max_distance)
        last_bin = F.floor((F.col("end") + margin) / max_distance)
        return parts.withColumn("cell", F.explode(F.sequence(first_bin, last_bin)))

    join_condition = F.expr(
        f"""own.key = other.key AND own.scope = other.scope AND own.cell = other.cell
        AND (own.role = '{SECRET}') != (other.role = '{SECRET}')
        AND other.start <= own.end + {max_distance} AND own.start <= other.end + {max_distance}"""
    )
    linked = (
        explode_bins(max_distance)
        .alias("own")
        .join(explode_bins(0).alias("other"), join_condition, "left_semi")
    )
    return linked.select("key", "rule", "start").distinct()
