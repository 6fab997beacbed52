"""Test trained block weights on held-out synthetic pages."""

import random

import pyarrow as pa
import pytest

from cashtide.llm.html_blocks import parse_blocks
from cashtide.llm.html_extraction import WEIGHTS, extract_main_text
from cashtide.llm.html_training import label_blocks, train_weights
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows


def create_labelled_pages(spark, records: list[tuple]):
    columns = [pa.array([row[i] for row in records], pa.string()) for i in range(2)]
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns, names=["html", "text"])).coalesce(2)
    )


def page_with_sources(rng: random.Random) -> tuple[str, str]:
    """Generate an article ending in a list of source links, which the default weights misclassify as a menu."""
    title = generate_text(rng, 4)
    paragraphs = [f"{generate_text(rng, rng.randint(10, 60))}." for _ in range(3)]
    sources = [generate_text(rng, 3) for _ in range(4)]
    links = "".join(f'<li><a href="/">{source}</a>' for source in sources)
    menu = "".join(f'<li><a href="/">{generate_text(rng, 2)}</a>' for _ in range(5))
    article_html = f"<h1>{title}</h1><p>{'<p>'.join(paragraphs)}<ul>{links}</ul>"
    page = f"<ul>{menu}</ul><article>{article_html}</article><div>{generate_text(rng, 12)}.</div><footer>{generate_text(rng, 6)}</footer>"
    return page, "\n".join([title, *paragraphs, *sources])


def test_trained_weights_outperform_defaults_on_held_out_pages(spark):
    rng = random.Random(21)
    pages = [page_with_sources(rng) for _ in range(60)]
    weights = train_weights(
        create_labelled_pages(
            spark, [*pages[:30], pages[0], (None, "a"), (pages[1][0], None), ("", "")]
        )
    )

    held_out_df = create_labelled_pages(spark, pages[30:])
    expected = {(text.replace("\n", " "),) for _, text in pages[30:]}
    assert expected.isdisjoint(
        collect_sorted_rows(extract_main_text(held_out_df), "text")
    )
    assert (
        set(collect_sorted_rows(extract_main_text(held_out_df, weights), "text"))
        == expected
    )
    assert weights["notice_wording"] == WEIGHTS["notice_wording"]


def test_labels_short_block_as_content_only_at_matching_position():
    blocks, _ = parse_blocks(
        "<p>boats<p>Title<p>The boats left before dawn.<p>Share<p>Yes.<p>Title"
    )
    labels = label_blocks(
        blocks, "Title\nA lost line\nThe boats left before dawn. Yes."
    )
    assert list(labels) == [False, True, True, False, True, False]


@pytest.mark.parametrize("records", [[], [("<p>all of it", "all of it"), (None, None)]])
def test_returns_default_weights_when_either_class_is_missing(spark, records):
    assert train_weights(create_labelled_pages(spark, records)) == WEIGHTS
