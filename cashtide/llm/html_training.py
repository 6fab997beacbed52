"""Train the block classifier for main-text extraction on labelled pages."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from cashtide.llm.html_blocks import Block
from cashtide.llm.html_extraction import WEIGHTS, extract_block_features
from cashtide.scaling.scratch import scratch_scope, stage_with_totals

FEATURES = tuple(name for name in WEIGHTS if name != "bias")
EXAMPLE_SCHEMA = pa.schema([(name, pa.float64()) for name in ("label", *FEATURES)])
# A block with fewer words, such as a menu entry, can match somewhere in the article by chance.
DISTINCTIVE_WORDS = 5


def train_weights(
    labelled_pages: DataFrame, regularization: float = 1e-3
) -> dict[str, float]:
    """Fit weights for :func:`extract_main_text` by logistic regression over every block of every page.

    Each row holds a page's ``html`` and its article ``text`` (empty if there is none). Pages may have any length.
    Rows with a null in either column are dropped, duplicate rows are all counted, and other columns are ignored. A
    feature that never occurs keeps its default weight. If the data lacks either content or boilerplate examples, the
    default weights are returned.
    """
    pages = labelled_pages.select("html", "text").dropna()
    blocks = pages.mapInArrow(
        _build_training_examples,
        ", ".join(f"{name} double" for name in EXAMPLE_SCHEMA.names),
    )
    with scratch_scope():
        examples, observed = stage_with_totals(
            blocks,
            both_labels=F.min("label") < F.max("label"),
            **{name: F.max(name) > 0 for name in FEATURES},
        )
        if not observed["both_labels"]:
            return dict(WEIGHTS)
        training_df = examples.select(
            "label", array_to_vector(array(*FEATURES)).alias("features")
        )
        model = LogisticRegression(regParam=regularization, standardization=False).fit(
            training_df
        )
    learned = {
        name: float(weight)
        for name, weight in zip(FEATURES, model.coefficients.toArray())
        if observed[name]
    }
    return WEIGHTS | learned | {"bias": model.intercept}


def label_blocks(blocks: Iterable[Block], article: str) -> Iterator[bool]:
    """Yield whether each block is content by matching the blocks against the article in order.

    Short blocks must match at the current position. Blocks of at least ``DISTINCTIVE_WORDS`` words may match later.
    """
    article = f" {' '.join(article.split())} "
    position = 0
    for block in blocks:
        search_text = f" {block.text} "
        is_distinctive = block.text.count(" ") + 1 >= DISTINCTIVE_WORDS
        match_start = article.find(
            search_text,
            position,
            None if is_distinctive else position + len(search_text),
        )
        if match_start >= 0:
            position = match_start + len(search_text) - 1
        yield match_start >= 0


def _build_training_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for html, article in zip(batch["html"], batch["text"]):
            blocks, features = extract_block_features(html.as_py())
            rows = [
                row | {"label": label}
                for row, label in zip(features, label_blocks(blocks, article.as_py()))
            ]
            yield pa.record_batch(
                {
                    name: [float(row[name]) for row in rows]
                    for name in EXAMPLE_SCHEMA.names
                },
                EXAMPLE_SCHEMA,
            )
