"""Templates for the full texts, standard notices and names of common licenses."""

from dataclasses import dataclass

NAME = "name"
NOTICE = "notice"
FULL_TEXT = "full_text"

# Confidence that a license applies, by evidence type.
EVIDENCE_SCORES = {NAME: 0.4, NOTICE: 0.8, FULL_TEXT: 1.0}


@dataclass(frozen=True)
class Template:
    """A text pattern, in ``template_automata`` markup, whose match is evidence of the license ``label``."""

    label: str
    evidence: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;match="{"|".join(alternatives)}">>'


_HOLDER_MARKUP = '<<var;name="holder";words="any">>'
_BULLET_MARKUP = '<<var;name="bullet";words="1">>'
_LICENSED_UNDER = f"{_one_of('licensed', 'released', 'distributed', 'available', 'published')} under {_optional('the terms of')}"
_OPTIONAL_ARTICLE = _optional(_one_of("the", "a", "an"))

# A mention of one of these license families is the weakest accepted evidence.
FAMILY_NAMES = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    {_optional("or")} associated documentation files (the "Software"), to deal in the Software without restriction,
    including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
    sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial portions of the
    Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_HOLDER_MARKUP} BE LIABLE FOR ANY CLAIM, DAMAGES
    OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
    WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
    all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER_MARKUP} {_one_of("DISCLAIMS", "DISCLAIM")} ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
    {_HOLDER_MARKUP} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
    RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
    ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_BULLET_MARKUP} Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. {_BULLET_MARKUP} Redistributions in binary
    form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = f"""{_BULLET_MARKUP} Neither the name of {_HOLDER_MARKUP} nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_HOLDER_MARKUP} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
    ARE DISCLAIMED. IN NO EVENT SHALL {_HOLDER_MARKUP} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
    OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
    USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
    CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
    THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# The label, name and version spellings of each GNU license.
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", ("2", "2 0")),
    ("gpl-3.0", "GNU General Public License", ("3", "3 0")),
    ("lgpl-2.1", "GNU Lesser General Public License", ("2 1",)),
    ("lgpl-3.0", "GNU Lesser General Public License", ("3", "3 0")),
    ("agpl-3.0", "GNU Affero General Public License", ("3", "3 0")),
)

# The short and long names of the Creative Commons licenses.
_CC_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": f"Attribution-{_one_of('NoDerivatives', 'NoDerivs')}",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": f"Attribution-NonCommercial-{_one_of('NoDerivatives', 'NoDerivs')}",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_NOTICES = [
    ("mit", f"{_LICENSED_UNDER} {_OPTIONAL_ARTICLE} MIT License"),
    (
        "apache-2.0",
        f"{_LICENSED_UNDER} {_OPTIONAL_ARTICLE} Apache {_one_of('License Version 2 0', 'License 2 0', '2 0 License')}",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "cc0-1.0",
        f"{_LICENSED_UNDER} {_OPTIONAL_ARTICLE} {_optional('Creative Commons')} CC0 {_optional('1.0')}",
    ),
    *(
        (label, notice)
        for label, name, versions in _GNU_LICENSES
        for notice in (
            f"{_LICENSED_UNDER} {_OPTIONAL_ARTICLE} {name}, {_one_of('version', 'v')} {_one_of(*versions)}",
            f"""you can redistribute it and/or modify it under the terms of the {name} as published by the
            Free Software Foundation, {_optional("either")} version {_one_of(*versions)} of the License""",
        )
    ),
    *(
        (
            f"cc-{short_name}-{version}",
            f"{_LICENSED_UNDER} {_OPTIONAL_ARTICLE} {name} {version}",
        )
        for short_name, long_name in _CC_LICENSES.items()
        for name in (f"CC {short_name}", f"Creative Commons {long_name}")
        for version in _CC_VERSIONS
    ),
]
_FULL_TEXTS = {
    "mit": _MIT,
    "isc": _ISC,
    "bsd-2-clause": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "bsd-3-clause": f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
}

TEMPLATES = (
    *(Template(label, NAME, name) for label, name in FAMILY_NAMES.items()),
    *(Template(label, NOTICE, notice) for label, notice in _NOTICES),
    *(
        Template(label, NOTICE, f"SPDX-License-Identifier: {label}")
        for label in dict(_NOTICES) | _FULL_TEXTS
    ),
    Template("all-rights-reserved", NOTICE, "All rights reserved"),
    *(Template(label, FULL_TEXT, text) for label, text in _FULL_TEXTS.items()),
)
