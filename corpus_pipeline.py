"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of input tables, and processes the full
output of the previous stage. All stages except the last preserve their input columns, including any extra ones. Every
stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cashtide.llm.decontamination import drop_contaminated
from cashtide.llm.jaccard_join import drop_near_duplicates
from cashtide.llm.language_id import filter_known_languages, train_profiles
from cashtide.llm.packing import pack_pieces
from cashtide.llm.queries import SEQUENCE_TOKENS, read_corpus_table, build_token_pieces
from cashtide.llm.secret_scan import mask_secrets
from cashtide.scaling.scratch import create_scratch_folder, scratch_scope
from cashtide.session import build_session
from cashtide.sources.filesystem import FileSystem
from cashtide.sources.publishing import TableFolder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the labelled languages, regardless of their own label and id.

    Drops texts that are null, empty or have no letters, and those that score far below the labelled documents of
    their nearest language. Duplicate rows are kept or dropped together. If no document is labelled there are no
    profiles to score against, so only texts without letters are dropped.
    """
    profiles = train_profiles(docs)
    if not profiles.grams:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return filter_known_languages(docs, profiles, label="lang")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of exact or near duplicates.

    Identical rows are reduced to one. Texts that are null or have no words are not duplicates of each other.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with passages in the ``benchmark`` table.

    Null and empty texts are kept. Each text is evaluated independently, even if its id is null or duplicated.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a mask showing its classification and update ``n_chars``. No rows are dropped.

    ``source`` is the owner; null counts as one owner. Rows without credentials, including null texts, are unchanged.
    """
    return mask_secrets(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences. Return one row per piece with its ``ids``.

    A null or empty text produces a single end token. Null ids are preserved.
    """
    return pack_pieces(build_token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the last stage.

    Each result is published as a Parquet table named after its stage, in ``output`` or a scratch folder by default, and
    read back by the next stage. Rerunning with the same ``output`` resumes after the last completed stage, or raises
    ``ValueError`` if the completed stages were run on a different input folder.
    """
    folder = TableFolder(spark, output or create_scratch_folder(spark, "corpus"))
    completed_stages = version.tables if (version := folder.latest()) else {}
    source = FileSystem(spark, sf_dir).absolute(sf_dir)
    if version and version.notes.get("source") != source:
        raise ValueError(
            f"{output} was not built from {source}; choose a new output folder"
        )
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        if name not in completed_stages:
            with scratch_scope(), folder.publish() as draft:
                draft.replace(name, stage(spark, docs, sf_dir))
                draft.notes["source"] = source
        docs = folder.read(name)
    return docs


def main() -> None:
    """Run the pipeline from a shell or spark-submit, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder to publish in and resume from"
    )
    args, spark = parser.parse_args(), build_session()
    run(spark, args.tables, args.output)
    version = TableFolder(spark, args.output).current()
    for name, _ in STAGES:
        print(
            f"{name:<18}{version.read(name).count():>15,} rows in {version.paths(name)[0]}"
        )


if __name__ == "__main__":
    main()
