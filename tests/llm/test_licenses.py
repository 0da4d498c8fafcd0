import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm import license_templates
from ratewright.llm.licenses import with_licenses
from ratewright.llm.template_automata import TemplateAutomaton, parse_template
from ratewright.llm.words import SPLIT_ON_PUNCTUATION, split_words

ISC_LICENSE_TEXT = """Copyright (c) 2020 Example Works
 * Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
 * granted, provided that the above copyright notice and this permission notice appear in all copies.
 * THE SOFTWARE IS PROVIDED "AS IS" AND EXAMPLE WORKS DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
 * ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
 * DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
 * WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
 * USE OR PERFORMANCE OF THIS SOFTWARE."""

# Templates over single-letter words, mapped to their equivalent regular expressions.
TEMPLATES = {
    "a": "a",
    "a b a": "aba",
    "a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> d": "a(bc?)?d",
    'b <<var;name="x";words="3">> c c': "b.{0,3}cc",
    '<<var;name="x">> <<var;match="a|b c">> d <<beginOptional>>a<<endOptional>>': "(a|bc)d",
}


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("abcdz", max_size=14), min_size=1, max_size=3))
def test_automaton_matches_equivalent_regex(texts):
    expected = {
        (text_index, template_index, start): end
        for text_index, letters in enumerate(texts)
        for start in range(len(letters))
        for template_index, pattern in enumerate(TEMPLATES.values())
        for end in range(start, len(letters) + 1)
        if re.fullmatch(pattern, letters[start:end])
    }
    words = split_words(
        pa.array([", ".join(letters).upper() for letters in texts]),
        SPLIT_ON_PUNCTUATION,
    )
    assert list(TemplateAutomaton(list(TEMPLATES)).matches(words)) == [
        (*key, end) for key, end in expected.items()
    ]


@pytest.mark.parametrize(
    "markup", ["", '<<var;name="x">>', "a <<beginOptional>> b", "a <<endOptional>>"]
)
def test_rejects_malformed_templates(markup):
    with pytest.raises(ValueError, match="template"):
        parse_template(markup)


def test_licenses_truncated_at_copyright_holder_are_scanned_in_linear_time(monkeypatch):
    automaton = TemplateAutomaton(
        [template.markup for template in license_templates.TEMPLATES]
    )
    step_calls = []
    monkeypatch.setattr(
        automaton,
        "_step",
        lambda *args, step=automaton._step: step_calls.append(args) or step(*args),
    )
    words = split_words(
        pa.array([ISC_LICENSE_TEXT[: ISC_LICENSE_TEXT.index("THE AUTHOR")] * 4_000]),
        SPLIT_ON_PUNCTUATION,
    )
    assert not list(automaton.matches(words))
    assert len(step_calls) < 3 * len(words.hashes)
