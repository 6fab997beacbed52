"""Language identification by rank-order profiles.

The method is from Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most frequent
n-grams of a text or a language in descending order of frequency. The distance between a text and a language is the
out-of-place measure: the sum of rank differences between their profiles. N-grams here are one to three characters of
lower-cased, space-padded words. Three code points fit in one integer, so no hashing is needed.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    median,
    regexp_count,
    row_number,
    sort_array,
    struct,
)

from cashtide.llm.arrays import iter_chunks, find_run_starts
from cashtide.llm.documents import get_unused_column_name
from cashtide.llm.shuffles import settled
from cashtide.scaling.joins import join_lookup

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
TEXT_PROFILE_SIZE = 300
# Together with the profile size, this bounds the model that is collected to the driver and sent to the tasks.
MAX_LANGUAGES = 500
# Any text in a language's script can reach 40% of its median score from unigrams and common bigrams alone.
SHARE_OF_USUAL_SCORE = 0.5

SPACE = ord(" ")
CODE_POINT_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's n-grams in rank order. A missing n-gram incurs an out-of-place penalty of ``size``."""

    grams: dict[str, list[int]]
    size: int


def train_profiles(
    labelled_docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageProfiles:
    """Train language profiles on all n-grams of the rows with non-null ``text`` and ``lang``.

    Duplicate rows are all counted. Frequency ties are broken by n-gram length (shortest first), then by code point.
    """
    examples = labelled_docs.select(
        col("lang").cast("string").alias("lang"), col("text").alias("text")
    ).dropna()
    counts = (
        examples.mapInArrow(_count_ngrams_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .sum("n")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("sum(n)"), "gram"))
    ranked = counts.withColumn("rank", rank).filter(col("rank") <= size)
    profiles = ranked.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "gram")))["gram"]
    )
    profile_rows = profiles.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it is hardly a column of languages"
        )
    return LanguageProfiles(dict(profile_rows), size)


def with_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_profile_size: int = TEXT_PROFILE_SIZE,
) -> DataFrame:
    """Add ``lang_pred``, the language predicted from the full ``text``, and ``score``, without a shuffle.

    The score is 1 when all n-gram ranks match and 0 when the language has none of the n-grams. Ties are broken by
    language name. Null texts and texts without letters get ``und`` with score 0, as do all texts if there are no
    profiles. Only ``text`` is read, so ids and duplicate rows have no effect. Existing ``lang_pred`` and ``score``
    columns are overwritten, all other columns are preserved, and empty input returns an empty DataFrame.
    """

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _LanguageClassifier(profiles, text_profile_size)
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        for texts in batches:
            yield pa.array(
                [classifier.nearest(text.as_py() or "") for text in texts], result_type
            )

    result_col = get_unused_column_name(docs, "result")
    # Mark the UDF nondeterministic so the optimizer does not inline it into later filters and evaluate it twice.
    scored = docs.withColumn(result_col, predict_language.asNondeterministic()("text"))
    return scored.withColumns(
        {name: col(result_col)[name] for name in ("lang_pred", "score")}
    ).drop(result_col)


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.05,
    label: str | None = None,
) -> DataFrame:
    """Return the documents, unchanged, that :func:`with_language` assigns to a trained language.

    The default ``min_score`` rejects only text that has no letters or is in another script. If ``label`` names a
    column of language labels, a text must also reach half the median score of the documents labelled with its predicted
    language, which rejects noise and dissimilar languages in the same script. The threshold is lower for short texts
    because their scores vary more, so noise only a few words long may pass.
    """
    label_col = (col(label) if label else lit(None)).cast("string").alias("label")
    scored = with_language(
        docs.select(struct("*").alias("document"), "text", label_col), profiles
    )
    scored = scored.drop("text").filter(col("lang_pred") != UNDETERMINED)
    if label:
        # Texts are scored twice, once for the medians and once for filtering, to avoid materializing the corpus.
        scored = _filter_by_language_threshold(scored)
    return scored.filter(col("score") >= min_score).select("document.*")


def _filter_by_language_threshold(scored: DataFrame) -> DataFrame:
    """Keep rows that meet their predicted language's score threshold, or whose language has no labelled rows."""
    # Rounding bounds the number of distinct values the exact median must count, regardless of corpus size.
    medians = scored.groupBy(col("label").alias("lang_pred")).agg(
        median(F.round("score", 3)).alias("usual")
    )
    score = col("score")
    threshold = SHARE_OF_USUAL_SCORE * coalesce("usual", lit(0))
    tolerance = F.pow(regexp_count("document.text", lit(r"\p{L}")), -0.5)
    # The first comparison short-circuits, skipping the letter count for most texts.
    meets_threshold = (score >= threshold) | (score >= threshold * (1 - tolerance))
    return join_lookup(scored, settled(medians), ["lang_pred"], "left").filter(
        meets_threshold
    )


class _LanguageClassifier:
    """Nearest-profile classifier backed by a rank matrix with one row per n-gram and one column per language."""

    def __init__(self, profiles: LanguageProfiles, text_profile_size: int):
        self.languages = sorted(profiles.grams)
        self.penalty = profiles.size
        self.text_profile_size = text_profile_size
        self.letters = _build_letter_table()
        # The last row is a sentinel for out-of-vocabulary n-grams.
        self.grams = np.array(
            sorted({np.iinfo(np.int64).max}.union(*profiles.grams.values()))
        )
        self.ranks = np.full(
            (len(self.grams), len(self.languages)),
            self.penalty + text_profile_size,
            np.int32,
        )
        for column, language in enumerate(self.languages):
            ngrams = profiles.grams[language]
            self.ranks[np.searchsorted(self.grams, ngrams), column] = np.arange(
                len(ngrams)
            )

    def nearest(self, text: str) -> tuple[str, float]:
        ngrams, counts = _count_text_ngrams(text, self.letters)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.text_profile_size]]
        rows = np.searchsorted(self.grams, profile)
        rows[self.grams[rows] != profile] = -1
        out_of_place = np.abs(self.ranks[rows] - np.arange(len(profile))[:, None])
        distances = np.minimum(out_of_place, self.penalty).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (self.penalty * len(profile))


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    for batch in batches:
        for chunk in iter_chunks([batch.sort_by("lang")]):
            for group in (
                pa.table(chunk)
                .group_by("lang", use_threads=False)
                .aggregate([("text", "list")])
                .to_pylist()
            ):
                ngrams, counts = _count_text_ngrams(
                    " ".join(group["text_list"]), letter_table
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(group["lang"], len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return np.where(np.char.isalpha(code_points.view("<U1")), code_points, SPACE)


def _count_text_ngrams(
    text: str, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams in ascending order, along with their counts."""
    unigrams = letter_table.take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    ).astype(np.int64)
    is_letter = unigrams != SPACE
    bigrams = unigrams[:-1] << CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << CODE_POINT_BITS | unigrams[2:]
    # Zero out n-grams that fall between words or span two words. Zero sorts first and is skipped below.
    ngrams = np.concatenate(
        [
            unigrams * is_letter,
            bigrams * (is_letter[:-1] | is_letter[1:]),
            trigrams * is_letter[1:-1],
        ]
    )
    ngrams.sort()
    run_starts = find_run_starts(ngrams)[1:]
    return ngrams[run_starts], np.diff(run_starts, append=len(ngrams))
