"""Synthetic text for tests."""

import random

DOCS_SCHEMA = "doc_id long, text string"

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "ÉCOLE école \u00a0 İ ǅ",
    "😀 a\x00b 漢字",
    "x" * 70_000,
    "ab " * 30_000,
]


def make_random_text(seed: object, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(40)}"
        words[pos : pos + 1] = rng.choice([[new_word], [], [words[pos], new_word]])
    return " ".join(words)
