"""Exact, reproducible holdout splits, stratified by quantiles of the rating or of any numeric column.

Sampling orders each stratum by a salted MD5 of user and movie, then by rating and timestamp, and
selects the first 10% by default. Sorting the strata would push the table through four tasks. Instead,
counting passes find the stratum boundaries and then each stratum's cutoff (its last sampled row), and
every row is compared with that cutoff. The ratings are neither shuffled nor sorted. Cross-validation
folds use the same ordering, with one cutoff per fold boundary.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.operators.enrichment import filter_rated
from ratewright.operators.grids import sql_literal
from ratewright.operators.joins import lookup_join, union_by_name
from ratewright.operators.selection import ordinal_key, find_quantile_brackets
from ratewright.runtime.parallel import run_in_parallel
from ratewright.runtime.scratch import materialize
from ratewright.runtime.session import repartition_if_small
from ratewright.sources.dataset import RATING_COLUMNS

# Sampling defaults: the seed, the sample fraction and the number of strata (quartiles).
DEFAULT_SEED = 1
HOLDOUT_FRACTION = Fraction(1, 10)
DEFAULT_STRATA = 4
DEFAULT_FOLDS = 5
# Capped because every stratum's boundary and cutoffs are embedded in the query plan as literals.
MAX_STRATA = 100
MAX_FOLDS = 20

# Ratings with at most this many distinct values are stratified in the same pass that builds the histogram.
MAX_DISCRETE_VALUES = 101
# The cutoff search sorts at most this many rows per stratum; larger sets are first narrowed by counting.
MAX_SORT_ROWS = 200_000

# The sample hash (``ticket``) is the first 28 bits of a row's digest. The first pass counts rows by its top 8 bits.
_SAMPLE_HASH_HEX_LENGTH = 7
_FIRST_PASS_BUCKETS = 256
# Number of leading sort key components derived from the sample hash alone.
_SAMPLE_HASH_DIGITS = 3
_STRATUM_COL = "_stratum"
_DUPLICATE_INDEX_COL = "_copy_no"
_SPLIT_COLUMNS = ("band", "picked", "held_out", "fold_no")


@dataclass(frozen=True)
class SampleSpec:
    """A seeded sample, stratified into ``bands`` quantile bins of column ``by``. Different salts give independent samples."""

    salt: str
    seed: int = DEFAULT_SEED
    share: Fraction = HOLDOUT_FRACTION
    by: str = "rating"
    bands: int = DEFAULT_STRATA

    def __post_init__(self):
        if self.by in _SPLIT_COLUMNS:
            raise ValueError(
                f"A draw adds the column {self.by}, and so cannot be stratified by it"
            )
        if not self.salt.isidentifier():
            raise ValueError(f"The salt must be a plain word, not {self.salt!r}")
        if not 0 < self.share <= 1:
            raise ValueError(f"The share to draw must lie in (0, 1], not {self.share}")
        if not 1 <= self.bands <= MAX_STRATA:
            raise ValueError(f"A draw takes 1 to {MAX_STRATA} bands, not {self.bands}")

    @property
    def ticket(self) -> str:
        return f"{self.salt}_ticket"

    @property
    def digest(self) -> str:
        """SQL expression for a row's salted MD5 digest."""
        return f"md5(concat_ws(':', '{self.salt}:{self.seed}', user_id, movie_id))"

    @property
    def order(self) -> list[str]:
        """SQL expressions for the sort key. Each component splits a group into a bounded number of subgroups."""
        hash_col = self.ticket
        ts = f"coalesce(ts, {-(2**63)}L)"
        hash_keys = [
            f"shiftright({hash_col}, 20)",
            f"shiftright({hash_col}, 10)",
            hash_col,
        ]
        stratum_keys = [
            f"shiftright({_STRATUM_COL}, {bits})"
            for bits in (48, 32, 16, 0)
            if self.by not in RATING_COLUMNS
        ]
        return [
            *hash_keys,
            self.digest,
            "rating",
            f"shiftright({ts}, 17)",
            ts,
            *stratum_keys,
        ]

    def quota(self, n_rows: int) -> int:
        """Return the sample size for ``n_rows`` rows. A fraction such as 0.07 is treated as an exact decimal."""
        return math.ceil(n_rows * Fraction(str(self.share)))


@dataclass(frozen=True)
class _Cutoff:
    """The end of a stratum's sample: after ``wanted`` of the ``size`` rows with sort key prefix ``digits``."""

    digits: tuple
    wanted: int
    size: int

    @property
    def is_clean(self) -> bool:
        return self.wanted == self.size

    def compared(self, order: list[str], operator: str) -> str:
        """Build a SQL predicate comparing a row's sort key prefix with the cutoff, using ``=`` or ``<=``."""
        prefix_len = len(self.digits)
        if prefix_len <= _SAMPLE_HASH_DIGITS:
            return f"{order[prefix_len - 1]} {operator} {self.digits[-1]}"
        # The full digest is computed only for the few rows whose sample hash equals the cutoff's.
        hash_col = order[_SAMPLE_HASH_DIGITS - 1]
        cutoff_hash = self.digits[_SAMPLE_HASH_DIGITS - 1]
        row_keys = ", ".join(order[_SAMPLE_HASH_DIGITS:prefix_len])
        cutoff_keys = ", ".join(map(sql_literal, self.digits[_SAMPLE_HASH_DIGITS:]))
        tie_condition = f"{hash_col} = {cutoff_hash} AND struct({row_keys}) {operator} struct({cutoff_keys})"
        return (
            tie_condition
            if operator == "="
            else f"{hash_col} < {cutoff_hash} OR ({tie_condition})"
        )


def stratified_sample(
    ratings: DataFrame, draw: SampleSpec, sortable_rows: int = MAX_SORT_ROWS
) -> DataFrame:
    """Return every rated row with its stratum (``band``) and a sample membership flag (``picked``).

    Strata are bounded by the distinct quantiles of the stratification column. They are numbered from 1,
    are right-closed and include the lowest edge. Rows where the column is null or NaN form stratum 0.
    The column is retained alongside the four rating columns.
    """
    return _flag_sampled_rows(
        _with_sample_hashes(ratings, draw), draw, sortable_rows
    ).drop(draw.ticket, _STRATUM_COL)


def sample_with_coverage(ratings: DataFrame, draw: SampleSpec) -> DataFrame:
    """Like ``stratified_sample``, adding ``held_out`` for sampled rows whose user and movie both occur in unsampled rows."""
    unsampled, sampled = _check_holdout_coverage(
        _with_sample_hashes(ratings, draw), draw
    )
    return union_by_name(
        [unsampled.withColumn("held_out", F.lit(False)), sampled]
    ).drop(draw.ticket, _STRATUM_COL)


def assign_stratified_folds(
    ratings: DataFrame,
    draw: SampleSpec,
    n_folds: int = DEFAULT_FOLDS,
    sortable_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Return every rated row with its ``band``, as in ``stratified_sample``, and a 1-based ``fold_no``.

    Each stratum is split, in sampling order, into ``n_folds`` contiguous ranges whose sizes differ by at
    most one row. ``draw.share`` is ignored.
    """
    if not 2 <= n_folds <= MAX_FOLDS:
        raise ValueError(f"Rows are divided into 2 to {MAX_FOLDS} folds, not {n_folds}")
    banded, histogram = _assign_strata(_with_sample_hashes(ratings, draw), draw)
    cumulative_specs = [
        replace(draw, share=Fraction(i, n_folds)) for i in range(1, n_folds)
    ]
    searches = [
        partial(_resolve_cutoffs, banded, histogram, spec, sortable_rows)
        for spec in cumulative_specs
    ]
    fold_cutoffs = run_in_parallel(ratings.sparkSession, *searches)
    past_cutoff_flags = [
        (~_compare_to_cutoff(draw, "<=", cutoffs)).cast("int")
        for cutoffs in fold_cutoffs
    ]
    remaining = banded.withColumn("fold_no", sum(past_cutoff_flags, F.lit(1)))

    # Duplicates of a single row can span several fold boundaries.
    duplicate_cutoffs = defaultdict(list)
    duplicate_dfs = []
    for stratum, cutoff in (
        entry
        for cutoffs in fold_cutoffs
        for entry in _filter_unresolved_cutoffs(cutoffs).items()
    ):
        duplicate_cutoffs[stratum, cutoff.digits].append(cutoff)
    for (stratum, _), cutoffs in duplicate_cutoffs.items():
        is_duplicate = _compare_to_cutoff(draw, "=", {stratum: cutoffs[0]})
        fold_no = sum(
            (
                (F.col(_DUPLICATE_INDEX_COL) >= cutoff.wanted).cast("int")
                for cutoff in cutoffs
            ),
            F.col("fold_no"),
        )
        duplicate_dfs.append(
            _generate_numbered_duplicates(
                remaining.where(is_duplicate), cutoffs[0]
            ).withColumn("fold_no", fold_no)
        )
        remaining = remaining.where(~is_duplicate)
    return union_by_name([remaining, *duplicate_dfs]).drop(
        draw.ticket, _STRATUM_COL, _DUPLICATE_INDEX_COL
    )


def split_dev_validation(
    ratings: DataFrame, seed: int = DEFAULT_SEED, fraction: Fraction = HOLDOUT_FRACTION
) -> DataFrame:
    """Label every rated row with its ``subset``. The validation set matches that of ``three_way_split``."""
    outer_spec = SampleSpec("outer", seed, fraction)
    dev, validation = _split_holdout(
        _with_sample_hashes(ratings, outer_spec), outer_spec
    )
    return _union_with_labels("subset", working=dev, validation=validation)


def three_way_split(
    ratings: DataFrame, seed: int = DEFAULT_SEED, fraction: Fraction = HOLDOUT_FRACTION
) -> DataFrame:
    """Label every rated row with its ``fold``, holding out validation first and then test from the remainder.

    Every user and movie in either holdout set also occurs in train.
    """
    outer_spec = SampleSpec("outer", seed, fraction)
    inner_spec = SampleSpec("inner", seed, fraction)
    dev, validation = _split_holdout(
        _with_sample_hashes(ratings, outer_spec, inner_spec), outer_spec
    )
    train, test = _split_holdout(dev, inner_spec)
    return _union_with_labels("fold", train=train, test=test, validation=validation)


def filter_folds(folds: DataFrame, *names: str) -> DataFrame:
    """Return the rows in the named folds."""
    return folds.where(F.col("fold").isin(*names))


def get_dev_set(folds: DataFrame) -> DataFrame:
    """Return the train and test folds, the only data that exploration and tuning may use."""
    return filter_folds(folds, "train", "test")


def with_coverage(candidates: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``user_known`` and ``movie_known`` flags indicating whether each id occurs in ``training``."""
    flagged = candidates
    for key, flag in (("user_id", "user_known"), ("movie_id", "movie_known")):
        known_ids = training.select(key).distinct().withColumn(flag, F.lit(True))
        flagged = lookup_join(flagged, known_ids, key, keys_from=candidates).fillna(
            False, [flag]
        )
    return flagged


def compute_rating_strata(
    counts: Mapping[float, int], n_strata: int = DEFAULT_STRATA
) -> dict[float, int]:
    """Map each rating value to its 1-based stratum. Strata are right-closed and include the lowest edge."""
    values = sorted(counts)
    cumulative_counts = list(accumulate(counts[value] for value in values))

    def quantile(probability: Fraction) -> Fraction:
        position = probability * (cumulative_counts[-1] - 1)
        lower, upper = (
            Fraction(values[bisect_right(cumulative_counts, round_fn(position))])
            for round_fn in (math.floor, math.ceil)
        )
        return lower + (upper - lower) * (position % 1)

    edges = sorted(
        {quantile(probability) for probability in _quantile_probabilities(n_strata)}
    )
    return {value: max(1, bisect_left(edges, value)) for value in values}


def _quantile_probabilities(n_strata: int) -> list[Fraction]:
    return [Fraction(i, n_strata) for i in range(n_strata + 1)]


def _with_sample_hashes(ratings: DataFrame, *specs: SampleSpec) -> DataFrame:
    """Hash each row once, so that the counting passes only read small integers."""
    hash_cols = {
        spec.ticket: F.expr(
            f"int(conv(left({spec.digest}, {_SAMPLE_HASH_HEX_LENGTH}), 16, 10))"
        )
        for spec in specs
    }
    extra_cols = {spec.by for spec in specs} - set(RATING_COLUMNS)
    # An extra stratification column is the final tie-breaker, so only fully identical rows count as duplicates.
    stratum_cols = {
        _STRATUM_COL: F.coalesce(
            ordinal_key(ratings, name), F.isnull(name).cast("bigint")
        )
        for name in extra_cols
    }
    return materialize(
        repartition_if_small(
            filter_rated(ratings).select(*RATING_COLUMNS, *extra_cols)
        ).withColumns(hash_cols | stratum_cols)
    )


def _split_holdout(df: DataFrame, draw: SampleSpec) -> tuple[DataFrame, DataFrame]:
    """Split into retained and holdout rows. A sampled row is retained if its user or movie has no unsampled row."""
    unsampled, sampled = _check_holdout_coverage(df, draw)
    return union_by_name([unsampled, sampled.where("NOT held_out")]).drop(
        *_SPLIT_COLUMNS
    ), sampled.where("held_out").drop(*_SPLIT_COLUMNS)


def _check_holdout_coverage(
    df: DataFrame, draw: SampleSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the unsampled rows, and the sampled rows materialized with a ``held_out`` flag."""
    flagged = _flag_sampled_rows(df, draw, MAX_SORT_ROWS)
    ids = flagged.selectExpr(
        "stack(2, true, user_id, false, movie_id) AS (is_user, id)", "picked"
    )
    cold_start_ids = materialize(
        ids.groupBy("is_user", "id")
        .agg(F.every("picked").alias("stranded"))
        .where("stranded")
    )
    cold_start_users = cold_start_ids.where("is_user").selectExpr(
        "id AS user_id", "stranded AS user_id_stranded"
    )
    cold_start_movies = cold_start_ids.where("NOT is_user").selectExpr(
        "id AS movie_id", "stranded AS movie_id_stranded"
    )
    joined = lookup_join(
        flagged.where("picked"), cold_start_users, "user_id", keys_from=df
    )
    joined = lookup_join(joined, cold_start_movies, "movie_id", keys_from=df)
    is_covered = F.isnull("user_id_stranded") & F.isnull("movie_id_stranded")
    return flagged.where("NOT picked"), materialize(
        joined.select(*flagged.columns, is_covered.alias("held_out"))
    )


def _union_with_labels(label_col: str, **splits: DataFrame) -> DataFrame:
    return union_by_name(
        df.select(*RATING_COLUMNS, F.lit(label).alias(label_col))
        for label, df in splits.items()
    )


def _flag_sampled_rows(
    df: DataFrame, draw: SampleSpec, sortable_rows: int
) -> DataFrame:
    """Add ``band`` and ``picked`` to a DataFrame that already has the sample hash column."""
    banded, histogram = _assign_strata(df, draw)
    cutoffs = _resolve_cutoffs(banded, histogram, draw, sortable_rows)
    duplicate_dfs = []
    for stratum, cutoff in _filter_unresolved_cutoffs(cutoffs).items():
        numbered = _generate_numbered_duplicates(
            banded.where(_compare_to_cutoff(draw, "=", {stratum: cutoff})), cutoff
        )
        duplicate_dfs.append(
            numbered.withColumn(
                "picked", F.col(_DUPLICATE_INDEX_COL) < cutoff.wanted
            ).drop(_DUPLICATE_INDEX_COL)
        )
    remaining = (
        banded.where(
            ~_compare_to_cutoff(draw, "=", _filter_unresolved_cutoffs(cutoffs))
        )
        if duplicate_dfs
        else banded
    )
    return union_by_name(
        [
            remaining.withColumn("picked", _compare_to_cutoff(draw, "<=", cutoffs)),
            *duplicate_dfs,
        ]
    )


def _assign_strata(df: DataFrame, draw: SampleSpec) -> tuple[DataFrame, list[tuple]]:
    """Return ``df`` with a ``band`` column, and the row counts per stratum and hash bucket."""
    stratum, histogram = _compute_discrete_strata(df, draw) or _compute_quantile_strata(
        df, draw
    )
    return df.withColumn("band", stratum), histogram


def _resolve_cutoffs(
    banded: DataFrame, histogram: Iterable[tuple], draw: SampleSpec, sortable_rows: int
) -> dict[int, _Cutoff]:
    """Each band's cut. One that is still unclean lies among copies of one row, which no comparison can separate."""
    order = draw.order
    cutoffs = _find_initial_cutoffs(histogram, draw)
    prefix_len = 1
    while (unresolved := _filter_unresolved_cutoffs(cutoffs)) and prefix_len < len(
        order
    ):
        if any(cutoff.size > sortable_rows for cutoff in unresolved.values()):
            prefix_len += 1
        else:
            prefix_len = (
                _SAMPLE_HASH_DIGITS if prefix_len < _SAMPLE_HASH_DIGITS else len(order)
            )
        cutoffs |= _refine_cutoffs(
            banded.where(_compare_to_cutoff(draw, "=", unresolved)),
            unresolved,
            order[:prefix_len],
        )
    return cutoffs


def _filter_unresolved_cutoffs(cutoffs: Mapping[int, _Cutoff]) -> dict[int, _Cutoff]:
    return {
        stratum: cutoff for stratum, cutoff in cutoffs.items() if not cutoff.is_clean
    }


def _compare_to_cutoff(
    draw: SampleSpec, operator: str, cutoffs: Mapping[int, _Cutoff]
) -> Column:
    """Compare each row with its stratum's cutoff using ``=`` or ``<=``; false if the stratum has no cutoff."""
    cases = " ".join(
        f"WHEN {stratum} THEN {cutoff.compared(draw.order, operator)}"
        for stratum, cutoff in cutoffs.items()
    )
    return F.expr(f"CASE band {cases} ELSE false END" if cutoffs else "false")


def _compute_discrete_strata(
    df: DataFrame, draw: SampleSpec
) -> tuple[Column, list[tuple]] | None:
    """Single-pass ``_compute_quantile_strata``. Return None unless stratifying by a low-cardinality rating."""
    if draw.by != "rating":
        return None
    limit = MAX_DISCRETE_VALUES * _FIRST_PASS_BUCKETS
    histogram = (
        df.groupBy("rating", F.expr(draw.order[0])).count().limit(limit + 1).collect()
    )
    rating_counts: Counter = Counter()
    for rating, _, count in histogram:
        rating_counts[rating] += count
    if len(rating_counts) > MAX_DISCRETE_VALUES:
        return None
    strata = compute_rating_strata(rating_counts, draw.bands) if rating_counts else {}
    upper_bounds = {stratum: rating for rating, stratum in sorted(strata.items())}
    cases = "".join(
        f"if(rating <= {sql_literal(upper)}, {stratum}, "
        for stratum, upper in upper_bounds.items()
    )
    return F.expr(f"{cases}0{')' * len(upper_bounds)}"), [
        (strata[rating], *bucket_and_count) for rating, *bucket_and_count in histogram
    ]


def _compute_quantile_strata(
    df: DataFrame, draw: SampleSpec
) -> tuple[Column, list[tuple]]:
    """Return the stratum expression, and the row counts per stratum and hash bucket."""
    key = ordinal_key(df, draw.by)
    # No value lies inside a bracket, so a value exceeds an edge if it exceeds the bracket's lower bound.
    inner_edges = sorted(
        set(find_quantile_brackets(df, key, _quantile_probabilities(draw.bands))[1])
    )[1:-1]
    # Reuse the materialized key of an extra stratification column instead of recomputing it for every edge.
    comparison_key = F.col(_STRATUM_COL) if _STRATUM_COL in df.columns else key
    stratum = F.when(key.isNull(), 0)
    for stratum_no, edge in enumerate(inner_edges, 1):
        stratum = stratum.when(comparison_key <= edge.lower, stratum_no)
    stratum = stratum.otherwise(len(inner_edges) + 1)
    return stratum, df.groupBy(stratum, F.expr(draw.order[0])).count().collect()


def _find_initial_cutoffs(
    histogram: Iterable[tuple], draw: SampleSpec
) -> dict[int, _Cutoff]:
    """Find the hash bucket in which each stratum reaches its sample size."""
    counts_by_stratum: dict[int, Counter] = defaultdict(Counter)
    for stratum, bucket, count in histogram:
        counts_by_stratum[stratum][bucket] += count

    cutoffs = {}
    for stratum, bucket_counts in counts_by_stratum.items():
        remaining_quota = draw.quota(bucket_counts.total())
        for bucket, size in sorted(bucket_counts.items()):
            if remaining_quota <= size:
                cutoffs[stratum] = _Cutoff((bucket,), remaining_quota, size)
                break
            remaining_quota -= size
    return dict(sorted(cutoffs.items()))


def _refine_cutoffs(
    boundary_rows: DataFrame, cutoffs: dict[int, _Cutoff], order: list[str]
) -> dict[int, _Cutoff]:
    """Group the rows at each cutoff by the longer prefix ``order``, and keep the group that reaches the sample size."""
    prefix_counts = boundary_rows.groupBy(
        "band", F.expr(f"struct({', '.join(order)}) AS digits")
    ).agg(F.count("*").alias("size"))
    quota_cases = " ".join(
        f"WHEN {stratum} THEN {cutoff.wanted}" for stratum, cutoff in cutoffs.items()
    )
    preceding_count = "sum(size) OVER (PARTITION BY band ORDER BY digits) - size"
    cutoff_groups = prefix_counts.selectExpr(
        "*", f"CASE band {quota_cases} END - ({preceding_count}) AS wanted"
    ).where("wanted BETWEEN 1 AND size")
    return {
        row.band: _Cutoff(tuple(row.digits), row.wanted, row.size)
        for row in cutoff_groups.collect()
    }


def _generate_numbered_duplicates(duplicates: DataFrame, cutoff: _Cutoff) -> DataFrame:
    """Regenerate duplicate rows with an index from a range, so that an exact number of them can be sampled."""
    row = duplicates.first()
    literals = [
        F.lit(row[name]).cast(sql_type).alias(name)
        for name, sql_type in duplicates.dtypes
    ]
    indices = duplicates.sparkSession.range(
        cutoff.size, numPartitions=cutoff.size // MAX_SORT_ROWS + 1
    )
    return indices.select(*literals, F.col("id").alias(_DUPLICATE_INDEX_COL))
