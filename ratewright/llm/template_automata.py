"""Compile templates into a single word-level automaton and find the passages that match.

Matching ignores case and punctuation. Templates use SPDX licence template markup:

- ``<<beginOptional>> ... <<endOptional>>`` marks an optional region, which can be nested.
- ``<<var;match="one|the other">>`` matches one of the listed alternatives.
- Any other ``<<var;...>>`` is a wildcard that matches up to 30 words, or up to n with ``words="n"``.
  With ``words="any"`` it is unbounded and ends at the first occurrence of the template's next three
  words, which must be in the same paragraph.

All other text is required and must match word for word.
"""

import re
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from ratewright.llm.arrays import HashIndex
from ratewright.llm.words import SPLIT_ON_PUNCTUATION, TokenizedTexts, split_words

MAX_WILDCARD_WORDS = 30

_MARKUP_PATTERN = re.compile(
    r"<<(beginOptional|endOptional|var)((?:;\w+=\"[^\"]*\")*)>>"
)
_ANY_WORD, _ACCEPT = -1, -2
_TRANSITION_CACHE_SIZE = 1 << 16
# Words needed to terminate an unbounded wildcard. A shorter phrase, such as "as is", could be part of a name.
_NUM_CLOSING_WORDS = 3


@dataclass(frozen=True)
class Alternation:
    """Matches one of several alternatives. An optional region is an alternation with an empty alternative."""

    wordings: Sequence[Sequence[object]]


@dataclass(frozen=True)
class Wildcard:
    """Matches any sequence of up to ``max_words`` words, or of any length if ``max_words`` is None."""

    max_words: int | None


def parse_template(markup: str) -> list[object]:
    """Parse a template into words, alternations and wildcards, stripping leading and trailing optional parts."""
    region_stack: list[list[object]] = [[]]
    leading_text, *rest = _MARKUP_PATTERN.split(markup)
    region_stack[-1] += _tokenize_words(leading_text)
    for tag, attributes, text in zip(rest[::3], rest[1::3], rest[2::3], strict=True):
        if tag == "beginOptional":
            region_stack.append([])
        elif tag == "var":
            region_stack[-1].append(
                _parse_variable(dict(re.findall(r'(\w+)="([^"]*)"', attributes)))
            )
        elif len(region_stack) > 1:
            optional = region_stack.pop()
            region_stack[-1].append(Alternation([optional, []]))
        else:
            raise ValueError("A template ends an optional region that it did not begin")
        region_stack[-1] += _tokenize_words(text)
    required_indices = [
        index for index, part in enumerate(region_stack[0]) if not _is_optional(part)
    ]
    if len(region_stack) > 1 or not required_indices:
        raise ValueError(
            "A template needs mandatory wording, and must end every optional region"
        )
    return region_stack[0][required_indices[0] : required_indices[-1] + 1]


class TemplateAutomaton:
    """An NFA with one state per template word, lazily converted to a DFA during matching."""

    def __init__(self, markups: Sequence[str]):
        self._vocabulary: dict[str, int] = {}
        # State i is the accepting state for template i.
        self._expects = [_ACCEPT] * len(markups)
        self._follow: list[frozenset[int]] = [frozenset()] * len(markups)
        # Maps each unbounded wildcard's loop state to the states that terminate it when reached.
        self._loops: dict[int, frozenset[int]] = {}
        entry_states = [
            self._compile(parse_template(markup), frozenset({template_id}))
            for template_id, markup in enumerate(markups)
        ]
        self._start = frozenset().union(*entry_states)
        self._step = lru_cache(_TRANSITION_CACHE_SIZE)(self._next_states)
        self._index = HashIndex(
            split_words(
                pa.array(list(self._vocabulary), pa.string()), SPLIT_ON_PUNCTUATION
            ).hashes
        )

        start_bigrams = {
            (self._expects[state], self._expects[next_state])
            for state in self._start
            for next_state in self._follow[state]
        }
        self._opens_alone = np.array(
            [first for first, second in start_bigrams if second < 0], np.int64
        )
        self._opens_in_pair = np.array(
            [first << 32 | second for first, second in start_bigrams if second >= 0],
            np.int64,
        )

    def matches(
        self, words: TokenizedTexts, paragraph_starts: Container[int] = ()
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text_index, template_id, start, end)`` for the longest match of each template at each start word.

        ``paragraph_starts`` holds the positions, indexed across all texts, of words that follow a blank line.
        """
        positions, token_ids = self._index.find(words.hashes)
        tokens = np.full(len(words.hashes) + 1, len(self._vocabulary))
        tokens[positions] = token_ids
        is_candidate = np.isin(token_ids, self._opens_alone) | np.isin(
            token_ids << 32 | tokens[positions + 1], self._opens_in_pair
        )
        starts = positions[is_candidate]
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        for text_index, candidates in groupby(
            zip(text_indices.tolist(), starts.tolist(), strict=True), itemgetter(0)
        ):
            text_start, text_end = words.bounds[text_index : text_index + 2].tolist()
            ends = self._accepted(
                tokens, [start for _, start in candidates], text_end, paragraph_starts
            )
            for (start, template_id), end in sorted(ends.items()):
                yield text_index, template_id, start - text_start, end - text_start

    def _accepted(
        self,
        tokens: np.ndarray,
        starts: list[int],
        text_end: int,
        paragraph_starts: Container[int],
    ) -> dict[tuple[int, int], int]:
        """Map ``(start, template_id)`` to its match end. Starts with the same state set are merged, so each word is read once."""
        ends: dict[tuple[int, int], int] = {}
        active: dict[frozenset[int], list[int]] = {}
        for current_start, next_start in pairwise([*starts, text_end]):
            active.setdefault(self._start, []).append(current_start)
            for position in range(current_start, next_start):
                previous = active
                active = {}
                token = int(tokens[position])
                for states, match_starts in previous.items():
                    states = (
                        states.difference(self._loops)
                        if position in paragraph_starts
                        else states
                    )
                    states, accepting = self._step(states, token)
                    ends.update(
                        ((start, template_id), position + 1)
                        for template_id in accepting
                        for start in match_starts
                    )
                    if states:
                        shorter, active[states] = sorted(
                            (active.get(states, []), match_starts), key=len
                        )
                        active[states] += shorter
                if not active:
                    break
        return ends

    def _next_states(
        self, states: frozenset[int], token: int
    ) -> tuple[frozenset[int], frozenset[int]]:
        reached = frozenset().union(
            *(self._follow[s] for s in states if self._expects[s] in (token, _ANY_WORD))
        )
        accepting = frozenset(
            state for state in reached if self._expects[state] == _ACCEPT
        )
        terminated_loops = {
            loop for loop, terminators in self._loops.items() if terminators & reached
        }
        return reached - accepting - terminated_loops, accepting

    def _compile(
        self, parts: Sequence[object], follow: frozenset[int]
    ) -> frozenset[int]:
        """Add states for ``parts`` in reverse order and return the entry states."""
        follow_sets = []
        for part in reversed(parts):
            follow_sets.append(follow)
            if isinstance(part, Alternation):
                follow = frozenset().union(
                    *(
                        self._compile(alternative, follow)
                        for alternative in part.wordings
                    )
                )
            elif isinstance(part, Wildcard) and part.max_words is None:
                (loop,) = self._new_state(_ANY_WORD, follow)
                self._follow[loop] = follow | {loop}
                # The wildcard's first word needs a separate state because it may start a paragraph.
                follow |= self._new_state(_ANY_WORD, self._follow[loop])
                self._loops[loop] = (
                    follow_sets[-1 - _NUM_CLOSING_WORDS :][0]
                    if len(follow_sets) > 1
                    else frozenset()
                )
            elif isinstance(part, Wildcard):
                exit_states = follow
                for _ in range(part.max_words):
                    follow = exit_states | self._new_state(_ANY_WORD, follow)
            else:
                follow = self._new_state(
                    self._vocabulary.setdefault(part, len(self._vocabulary)), follow
                )
        return follow

    def _new_state(self, token: int, follow: frozenset[int]) -> frozenset[int]:
        self._expects.append(token)
        self._follow.append(follow)
        return frozenset({len(self._expects) - 1})


def _tokenize_words(text: str) -> list[str]:
    return [
        word.decode() for word in text.encode().translate(SPLIT_ON_PUNCTUATION).split()
    ]


def _parse_variable(attributes: dict[str, str]) -> Alternation | Wildcard:
    if re.fullmatch(r"[\w |-]+", attributes.get("match", "")):
        return Alternation(
            [
                _tokenize_words(alternative)
                for alternative in attributes["match"].split("|")
            ]
        )
    limit = attributes.get("words", MAX_WILDCARD_WORDS)
    return Wildcard(None if limit == "any" else int(limit))


def _is_optional(part: object) -> bool:
    if isinstance(part, Alternation):
        return any(all(map(_is_optional, alternative)) for alternative in part.wordings)
    return isinstance(part, Wildcard)
