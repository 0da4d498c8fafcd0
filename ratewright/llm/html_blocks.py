"""Split HTML into leaf text blocks and compute a feature vector for each block."""

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from html.parser import HTMLParser
from operator import and_

import numpy as np
import pyarrow as pa

from ratewright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
)
from ratewright.llm.words import SPLIT_ON_PUNCTUATION, split_words

# HTML elements grouped by layout behaviour.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas audio video".split()
)
# Maps a start tag to the open elements it implicitly closes. Every block element also closes a paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "body": {"head"},
}
_IMPLICITLY_CLOSED_TAGS |= {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id and role tokens that commonly identify each page region.
REGION_NAMES = {
    "content": "article main content post entry story text body prose",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs crumbs pagination pager tabs toc skip links",
    "header": "header masthead topbar banner brand logo",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side complementary widget rail related recommended popular trending teaser",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup disclaimer hidden",
    "advert": "ad ads advert adverts advertisement adslot sponsor sponsored promo promotion",
    "form": "form search newsletter subscribe signup login",
    "byline": "byline meta author share sharing social tags",
    "comments": "comment comments reply replies",
    # Ambiguous: these mark reader comments as often as a section of the article itself.
    "talk": "discussion responses thread feedback",
}
_FEATURE_TAGS = "p div section h1 h2 h3 h4 h5 h6 ul ol li dl table td th blockquote pre figure figcaption a label button option"
_NAME_BITS = {
    name: 1 << bit
    for bit, name in enumerate(
        " ".join([*REGION_NAMES.values(), _FEATURE_TAGS]).split()
    )
}
REGION_MASKS = {
    region: sum(_NAME_BITS[name] for name in names.split())
    for region, names in REGION_NAMES.items()
}
# Bitmasks for all boilerplate regions, and for those that can also appear inline within the main content.
BOILERPLATE_MASK = sum(
    mask for region, mask in REGION_MASKS.items() if region not in ("content", "talk")
)
_INLINE_BOILERPLATE_MASK = REGION_MASKS["advert"] | REGION_MASKS["notice"]
_NAME_HASH_BUCKETS = 32
_PATH_BYTES = (len(_NAME_BITS) + _NAME_HASH_BUCKETS + 7) // 8
_WORD_BUCKETS = 32
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's region.
_QUALIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none")


@dataclass
class Block:
    """A run of text between block-level tags. ``path`` is a bitmask of its ancestors' tag and class names.

    An inline advert or notice forms a separate block, and every block after the first on a line has
    ``continues`` set. ``spaced`` indicates whether whitespace separates such a block from the previous one.
    """

    text: str
    path: int
    linked_chars: int
    parent: int
    n_closed: int
    n_opened: int
    continues: bool
    spaced: bool


def joined_text(blocks: Sequence[Block], kept: Sequence[bool]) -> str:
    """Return the text of the kept blocks, rejoining blocks that belong to the same line."""
    lines: list[list[str]] = []
    for block, is_kept in zip(blocks, kept, strict=True):
        if not block.continues:
            lines.append([])
        lines[-1] += [" " * block.spaced, block.text if is_kept else ""]
    return "\n".join(
        filter(
            None,
            (
                line[1] if len(line) == 2 else " ".join("".join(line).split())
                for line in lines
            ),
        )
    )


def encode_path(names: Iterable[str]) -> int:
    """Encode tag or class names as a bitmask. Unknown names are hashed into a few shared buckets."""
    path = 0
    for name in names:
        path |= (
            _NAME_BITS.get(name)
            or 1 << len(_NAME_BITS) + zlib.crc32(name.encode()) % _NAME_HASH_BUCKETS
        )
    return path


def extract_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser can raise on marked sections and oversized character references, so treat them as browsers do.
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html.replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    # A boilerplate element (e.g. a form) that wraps all of a page's regions carries no signal, so clear its bits.
    region_bits = [
        block.path & (BOILERPLATE_MASK | _NAME_BITS["h1"]) for block in parser.blocks
    ]
    if len(set(region_bits)) > 1:
        wrapper_mask = reduce(and_, region_bits) & BOILERPLATE_MASK
        for block in parser.blocks:
            block.path &= ~wrapper_mask
    return parser.blocks


def compute_block_features(
    pages: Sequence[Sequence[Block]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per block (tag path, hashed bag of words, layout) and each page's row offsets."""
    blocks = [block for page in pages for block in page]
    offsets = lengths_to_offsets([len(page) for page in pages])
    packed_paths = np.frombuffer(
        b"".join(block.path.to_bytes(_PATH_BYTES) for block in blocks), np.uint8
    )
    path_features = np.unpackbits(packed_paths).reshape(len(blocks), 8 * _PATH_BYTES)
    masks = (
        np.frombuffer(bits.to_bytes(_PATH_BYTES), np.uint8)
        for bits in REGION_MASKS.values()
    )
    region_flags = [
        (packed_paths.reshape(-1, _PATH_BYTES) & mask).any(axis=1) for mask in masks
    ]

    words = split_words(
        pa.array([block.text for block in blocks], pa.string()), SPLIT_ON_PUNCTUATION
    )
    flat_indices = words.owners * _WORD_BUCKETS + (
        words.hashes % np.uint64(_WORD_BUCKETS)
    ).view(np.int64)
    bag_of_words = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(len(blocks), _WORD_BUCKETS)

    stats = [
        (
            len(b.text),
            b.linked_chars,
            b.parent,
            b.n_closed,
            b.n_opened,
            b.text[-1] in ".!?。",
        )
        for b in blocks
    ]
    n_chars, linked_chars, parent_ids, n_closed, n_opened, ends_sentence = (
        np.array(stats, np.int64).reshape(-1, 6).T
    )
    page_ids = offsets_to_row_indices(offsets)
    sibling_groups = np.unique(page_ids << 32 | parent_ids, return_inverse=True)[1]
    layout = [
        np.log1p(np.minimum(words.counts, 300)) / 3,
        np.minimum(linked_chars / n_chars, 1),
        ends_sentence,
        np.minimum(n_closed, 4) / 2,
        np.minimum(n_opened, 4) / 2,
        run_start_mask(sibling_groups),
        [block.continues for block in blocks],
        *region_flags,
        np.bincount(sibling_groups, n_chars)[sibling_groups]
        / np.bincount(page_ids, n_chars)[page_ids],
    ]
    return (
        np.hstack(
            (
                path_features,
                bag_of_words / (words.counts[:, None] + 2),
                np.column_stack(layout),
            ),
            dtype=np.float32,
        ),
        offsets,
    )


@dataclass
class _Element:
    tag: str
    path: int
    unseen: bool
    # Stack depth and id of the nearest block-level element (possibly this one), and the id of its block-level parent.
    block_depth: int
    block_number: int
    parent: int


class _BlockParser(HTMLParser):
    def __init__(self):
        HTMLParser.__init__(self)
        self.blocks: list[Block] = []
        self._open = [_Element("", 0, False, 0, 0, 0)]
        self._open_tags: Counter[str] = Counter()
        self._chunks: list[str] = []
        self._path = -1
        self._at_line_start = True
        self._continues = False
        self._linked_chars = self._parent = self._n_closed = self._n_opened = (
            self._n_elements
        ) = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        starts_block = (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._open[-1].unseen
        )
        if starts_block:
            self.end_block()
            while (
                parent := self._open[self._open[-1].block_depth].tag
            ) == "p" or parent in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.handle_endtag(parent)
        elif tag == "br" and not self._open[-1].unseen:
            self._break_line()
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        path = parent.path | _encode_element_path(tag, attrs)
        is_hidden = parent.unseen or tag in _NON_TEXT_TAGS
        if starts_block:
            self._n_opened, self._n_elements = self._n_opened + 1, self._n_elements + 1
            self._open.append(
                _Element(
                    tag,
                    path,
                    is_hidden,
                    len(self._open),
                    self._n_elements,
                    parent.block_number,
                )
            )
        else:
            self._open.append(
                _Element(
                    tag,
                    path,
                    is_hidden,
                    parent.block_depth,
                    parent.block_number,
                    parent.parent,
                )
            )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_open_count = self._open_tags[tag] - 1
        while 0 <= target_open_count < self._open_tags[tag]:
            if self._open[-1].block_depth == len(self._open) - 1:
                self.end_block()
                self._n_closed += 1
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            if not data.isspace():
                if (
                    self._path != -1
                    and (self._path ^ element.path) & _INLINE_BOILERPLATE_MASK
                ):
                    self.end_block(line_goes_on=True)
                self._path &= element.path
                self._at_line_start = False
                self._parent = element.parent
                self._linked_chars += len(data) if self._open_tags["a"] else 0
            self._chunks.append(data)

    def end_block(self, line_goes_on: bool = False) -> None:
        raw_text = "".join(self._chunks)
        if text := " ".join(raw_text.split()):
            layout_fields = (
                self._parent,
                self._n_closed,
                self._n_opened,
                self._continues,
                raw_text[0].isspace(),
            )
            self.blocks.append(
                Block(text, self._path, self._linked_chars, *layout_fields)
            )
            self._n_closed = self._n_opened = 0
        self._chunks = [" "] if line_goes_on and raw_text[-1:].isspace() else []
        self._path, self._linked_chars, self._continues = (
            -1,
            0,
            line_goes_on and (self._continues or bool(text)),
        )

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the block at an empty line."""
        if self._at_line_start:
            self.end_block()
        self._chunks.append(" ")
        self._at_line_start = True


def _encode_element_path(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    # Classes on the top-level elements describe the whole page rather than a region.
    if tag in ("html", "head", "body"):
        return 0
    path = _NAME_BITS.get(tag, 0)
    for name, value in attributes:
        if name in ("class", "id", "role"):
            path |= encode_path(
                token.lower()
                for token in _NAME_TOKEN_PATTERN.findall(
                    _QUALIFIER_PATTERN.sub("", value or "")
                )
            )
        elif name == "hidden" or (
            name == "style" and _DISPLAY_NONE_PATTERN.search(value or "")
        ):
            path |= _NAME_BITS["hidden"]
    return path
