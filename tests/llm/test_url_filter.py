import math
import random
import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm import queries
from ratewright.llm.corpus import Corpus
from ratewright.llm.segmentation import segment_min_cost
from ratewright.llm.url_filter import RULES_SCHEMA, fit_url_model, with_url_verdicts
from tests.support import assert_rows, collect_tuples

PAGES_SCHEMA = "url string, html string, unwanted boolean"
# The sites and their vocabulary are synthetic test data.
ALLOWED_WORDS = "garden recipes library science school museum weather travel".split()
BLOCKED_WORDS = "casino poker jackpot bonus lucky spins".split()
NEUTRAL_WORDS = "best online world daily top my".split()
WORD_COSTS = st.dictionaries(st.text("abé", min_size=1, max_size=3), st.floats(1, 12))


def make_synthetic_sites(seed, count):
    """Yield labeled pages, each paired with the words used to build its URL."""
    rng = random.Random(seed)
    for _ in range(count):
        is_unwanted = rng.random() < 0.25
        words = [
            rng.choice(NEUTRAL_WORDS),
            *rng.sample(BLOCKED_WORDS if is_unwanted else ALLOWED_WORDS, 2),
            "example",
        ]
        words += rng.sample(NEUTRAL_WORDS, 2)
        host = f"{''.join(words[:3])}.example"
        html = f"<script>var {''.join(words[1:3])}</script><p class=x>{' &amp; '.join(words).title()}, at {host}</p>"
        yield (
            f"https://{host}/{words[4]}{words[5]}/7?casino",
            html,
            is_unwanted,
        ), words


def reference_rule_match(url, rules):
    host, path = (
        re.search("://([^/?#]*)([^?#]*)", url).groups()
        if "://" in (url or "")
        else ("", "")
    )
    host = host.encode().lower().decode()
    matches = [
        (len(h + p), v, h + p)
        for v, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    _, verdict, rule = max(matches, default=(0, None, None))
    return host, path, rule, verdict


@settings(deadline=None, max_examples=300)
@given(st.text("abé", min_size=1, max_size=8), WORD_COSTS)
def test_viterbi_matches_brute_force_segmentation(name, costs):
    def total_cost(words):
        return sum(
            min(costs.get(word, math.inf), 4 + math.log(10) * len(word.encode()))
            for word in words
        )

    data = name.encode()
    encoded_costs = {word.encode(): cost for word, cost in costs.items()}
    edges = [
        (b, a, encoded_costs[data[a:b]])
        for a, b in combinations(range(len(data) + 1), 2)
        if data[a:b] in encoded_costs
    ]
    splits = (
        offsets
        for count in range(len(name))
        for offsets in combinations(range(1, len(name)), count)
    )
    words = segment_min_cost(name, edges, 4)
    assert "".join(words) == name
    assert total_cost(words) == pytest.approx(
        min(
            total_cost(name[a:b] for a, b in pairwise([0, *offsets, None]))
            for offsets in splits
        )
    )


def test_crawl_verdicts_apply_rules_then_block_only_unwanted_hosts(spark, data_root):
    data_dir, expected = str(data_root / "sf0.1"), []
    for page_id, url in collect_tuples(
        Corpus(spark, data_dir).pages.select("page_id", "url")
    ):
        host, path, rule, verdict = reference_rule_match(url, queries.URL_RULES)
        unwanted_match = re.search("adult|casino|pills|bets|spam|ads-", host)
        expected.append(
            (
                page_id,
                host,
                path,
                rule,
                verdict or ("block" if unwanted_match else "allow"),
            )
        )
    assert_rows(
        queries.url_verdicts(spark, data_dir).drop("host_words", "block_score"),
        expected,
    )
