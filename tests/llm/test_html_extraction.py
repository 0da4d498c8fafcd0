import html
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratewright.llm import html_extraction
from ratewright.llm.corpus import Corpus
from ratewright.llm.html_blocks import compute_block_features, extract_blocks
from ratewright.llm.html_examples import generate_synthetic_example
from ratewright.llm.lstm import BiLstm
from tests.support import collect_dicts

# These pages, including the reader comment, are synthetic test data.
TITLE = "Harbour bridge reopens"
FIRST_PARAGRAPH = "The old harbour bridge opened again on Monday after two years of repairs, and hundreds of people crossed it."
SECOND_PARAGRAPH = "Engineers replaced most of the deck and all of the cables, which had rusted far more than anyone expected."
COMMENT = "I walked across this morning and it looks wonderful, although the cycle lane is still much too narrow."
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LAYOUTS = [
    f"""<body class=has-sidebar><header><h1>The Daily Example</h1><nav>{MENU_HTML}</nav></header><main><article>
    <h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy two umbrellas today and get a third one free.</div><p>{SECOND_PARAGRAPH}
    </article><section id=comments><h2>Comments</h2><article class=comment><p>{COMMENT}</p></article></section></main>
    <aside><p>{COMMENT}</p></aside><footer>&copy; Example</footer>""",
    f"""<div id=cookieNotice><p>We use cookies to improve this site.</p><button>OK</button></div>
    <div class=navbar>{MENU_HTML}</div><div class="post-content">{ARTICLE_HTML}<form><label>Your email</label></form></div>
    <div class=comment-list><p>{COMMENT}</p></div><div class=site-footer>All rights reserved.</div>""",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{MENU_HTML}</div><div>Example Press 2024</div>",
    f"""<form><div class="page with-sidebar"><nav>{MENU_HTML}</nav><article class="post tag-social">{ARTICLE_HTML}</article>
    <aside><p>{COMMENT}</p></aside></div></form>""",
]


@pytest.fixture(scope="module")
def pages(spark, data_root):
    return Corpus(spark, str(data_root / "sf0.1")).pages


@pytest.fixture(scope="module")
def labeller(pages):
    return html_extraction.fit_block_labeller(pages.where(F.col("page_id") % 5 == 0))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>e &amp;amp; &#233;&nbsp;&lt;f&gt;",
            ["ab c d", "e &amp; é <f>"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script>a<style>p{}</style><!-- <p>c -->b',
            ["ab"],
        ),
        ("<div>a<div>b</div>c</span></p></div><hr>d", ["a", "b", "c", "d"]),
        (
            "<p>a<svg><title>t</title><text>u</text></svg> <![if x]>b<![bogus]> 1 < 2",
            ["a b 1 < 2"],
        ),
        ("a<br>b<br> <br/>c", ["a b", "c"]),
        pytest.param(f"a&#{'9' * 5_000};", ["a\ufffd"], id="absurd reference"),
        ("<TABLE><tr><td title='>'>a<td>b<tr><td>c", ["a", "b", "c"]),
    ],
)
def test_extracts_leaf_blocks(markup, blocks):
    assert [block.text for block in extract_blocks(markup)] == blocks


def test_bilstm_matches_reference_forward_pass():
    rng = np.random.default_rng(2)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in BiLstm.untrained(4, 3, rng).weights.items()
    }
    features = rng.standard_normal((9, 4))
    bounds = [0, 3, 3, 8, 9]
    expected = []

    def run_lstm(sequence, direction):
        hidden = cell = np.zeros(3)
        for x in sequence:
            gate_logits = (
                np.append(x, hidden) @ weights["gates"][direction]
                + weights["gate_bias"][direction, 0]
            )
            input_gate, forget_gate, output_gate = np.split(
                1 / (1 + np.exp(-gate_logits[:9])), 3
            )
            cell = input_gate * np.tanh(gate_logits[9:]) + forget_gate * cell
            yield (hidden := output_gate * np.tanh(cell))

    for embedded in np.split(
        np.tanh(features @ weights["embed"] + weights["embed_bias"]), bounds[1:-1]
    ):
        timesteps = zip(
            embedded,
            run_lstm(embedded, 0),
            reversed(list(run_lstm(embedded[::-1], 1))),
            strict=True,
        )
        expected += [
            np.concatenate(timestep) @ weights["label"] + weights["label_bias"][0]
            for timestep in timesteps
        ]
    assert BiLstm(weights).logits(features, np.array(bounds)) == pytest.approx(expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = BiLstm.untrained(4, 3, rng).weights
    network = BiLstm(
        {
            name: rng.normal(0, 0.7, values.shape)
            for name, values in initial_weights.items()
        }
    )
    features = rng.standard_normal((9, 4))
    bounds = np.array([0, 3, 3, 8, 9])
    labels = rng.integers(0, 2, 9)

    def perturbed_loss(values, index, delta):
        values[index] += delta
        logits = network.logits(features, bounds)
        values[index] -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(features, bounds, labels).items():
        for index in np.ndindex(gradient.shape):
            loss_diff = perturbed_loss(
                network.weights[name], index, 1e-6
            ) - perturbed_loss(network.weights[name], index, -1e-6)
            assert gradient[index] == pytest.approx(loss_diff / 2e-6, abs=1e-7)


def test_extracts_exact_article_text_from_held_out_pages(pages, labeller):
    for page in collect_dicts(
        html_extraction.with_main_text(pages.where(F.col("page_id") % 5 != 0), labeller)
    ):
        parts = re.split(
            r"</?(?:p|h1)>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", " ", part)).split())
            for part in parts
        )
        assert page["text"] == "\n".join(filter(None, blocks))


def test_block_context_improves_accuracy_on_held_out_synthetic_pages(labeller):
    blocks, labels = zip(
        *(generate_synthetic_example(("held out", i)) for i in range(300)), strict=True
    )
    (features, bounds), labels = compute_block_features(blocks), np.concatenate(labels)
    accuracy_with_context = np.mean((labeller.logits(features, bounds) > 0) == labels)
    accuracy_without_context = np.mean(
        (labeller.logits(features, np.arange(len(labels) + 1)) > 0) == labels
    )
    assert accuracy_with_context > max(0.98, accuracy_without_context + 0.02)


@pytest.mark.parametrize(
    "layout", LAYOUTS, ids=["semantic", "named", "bare", "wrapped"]
)
def test_extracts_article_from_hand_written_layouts(labeller, layout):
    assert html_extraction.extract_main_texts(
        pa.array([layout]), labeller
    ).to_pylist() == [f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"]


@pytest.mark.parametrize(
    "line",
    [
        f'{FIRST_PARAGRAPH} <span class="ad">Buy two umbrellas today!</span>',
        f"<span hidden>We use cookies to improve this site.</span>{FIRST_PARAGRAPH}",
        FIRST_PARAGRAPH.replace(
            "Monday ",
            'Monday<a class=sponsored> Cheap <b>flights</b></a> <i style="display:none">x</i>',
        ),
        FIRST_PARAGRAPH.replace("harbour", "har<span class=promo>Sale!</span>bour"),
        FIRST_PARAGRAPH.replace("people", "<span class=author>people</span>"),
    ],
)
def test_removes_inline_boilerplate_and_rejoins_surrounding_text(labeller, line):
    page = f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML.replace(FIRST_PARAGRAPH, line)}</article>"
    assert html_extraction.extract_main_texts(
        pa.array([page]), labeller
    ).to_pylist() == [f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"]


def test_keeps_article_discussion_section_and_removes_reader_comments(labeller):
    sections = {"Results": FIRST_PARAGRAPH, "Discussion": SECOND_PARAGRAPH}
    sections_html = "".join(
        f"<section id={name.lower()}><h2>{name}</h2><p>{text}</section>"
        for name, text in sections.items()
    )
    comments_html = f"<div class=discussion><h2>Discussion</h2>{f'<div><b>ann</b><p>{COMMENT}</div>' * 2}</div>"
    pages = [
        f"<article><h1>{TITLE}</h1>{sections_html}</article>{suffix}"
        for suffix in ("", comments_html)
    ]
    expected = f"{TITLE}\nResults\n{FIRST_PARAGRAPH}\nDiscussion\n{SECOND_PARAGRAPH}"
    assert (
        html_extraction.extract_main_texts(pa.array(pages), labeller).to_pylist()
        == [expected] * 2
    )
