"""Queries that run each operator on full tables with production settings. Each takes ``(spark, folder)``.

The input tables are ``documents``, ``pages`` and ``benchmark``. Long values are replaced with digests so that runs are
cheap to compare. Queries that can be expressed in SQL are followed by a DuckDB reference query used for testing.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cashtide.llm.decontamination import find_contamination
from cashtide.llm.html_extraction import extract_main_text
from cashtide.llm.jaccard_join import find_near_duplicate_clusters
from cashtide.llm.language_id import train_profiles, with_language
from cashtide.llm.license_scan import scan_licenses
from cashtide.llm.packing import pack_pieces
from cashtide.llm.search import build_index, search
from cashtide.llm.secret_scan import BASE_KINDS, KINDS, scan_secrets
from cashtide.llm.sharding import assign_shards, compute_shard_id
from cashtide.llm.spans import total_length
from cashtide.llm.suffix_dedup import remove_duplicate_substrings
from cashtide.llm.tokens import tokenize_pieces
from cashtide.sources.tables import table_path

N_SHARDS = 24
ID_BYTES = 8
QUERY_EVERY = 50
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048

_LOWER_CASED = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]+"


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(folder, name))


def build_shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot across 24 shards, and its shard after resharding to 25."""
    doc_sizes = read_corpus_table(spark, folder).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + ID_BYTES).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = assign_shards(doc_sizes, N_SHARDS)
    return assignments.withColumn(
        "grown_shard", compute_shard_id(assignments, N_SHARDS + 1)
    )


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and return removal statistics per document."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, folder), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        total_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses, maximum containment score and matched word spans."""
    spans = transform(
        "matches",
        lambda match: concat_ws(":", match["license"], match["start"], match["end"]),
    )
    licenses = sort_array(array_distinct("matches.license"))
    return scan_licenses(read_corpus_table(spark, folder)).select(
        "doc_id",
        size(licenses).cast("long").alias("n_licenses"),
        array_join(licenses, ",").alias("licenses"),
        array_max("matches.containment").alias("containment"),
        array_join(spans, ",").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and summarize the matching items."""
    contamination = find_contamination(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = f"""
    WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWER_CASED}, '{_ALPHANUMERIC}') AS words FROM documents),
    items AS (SELECT item_id, regexp_extract_all({_LOWER_CASED}, '{_ALPHANUMERIC}') AS words FROM benchmark),
    windows AS (
        SELECT item_id, n, unnest([array_to_string(words[i + 1:i + n], ' ') FOR i IN range(len(words) - n + 1)]) AS run
        FROM (SELECT *, least(len(words), 13) AS n FROM items) WHERE n > 0),
    runs AS (
        SELECT doc_id, unnest(range(len(words) - n + 1)) AS start,
               unnest([array_to_string(words[i + 1:i + n], ' ') FOR i IN range(len(words) - n + 1)]) AS run
        FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM texts)),
    hits AS (SELECT doc_id, item_id, unnest(range(start, start + n)) AS word FROM runs JOIN windows USING (run))
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY 1, 2"""


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained with one third of the documents held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 3
    docs = read_corpus_table(spark, folder).select(
        "doc_id", "text", "lang", fold.eqNullSafe(1).alias("held_out")
    )
    profiles = train_profiles(docs.filter("NOT held_out"))
    return with_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def find_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus, using the full text of every 50th document as a query."""
    docs = read_corpus_table(spark, folder)
    queries = docs.filter(col("doc_id") % QUERY_EVERY == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search(build_index(docs), queries, k=10)


def pack_corpus_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's sequence ID and offset."""
    return pack_pieces(
        build_token_pieces(read_corpus_table(spark, folder)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces with token IDs and their checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    pieces = tokenize_pieces(
        docs, os.path.join(tokenizer_dir, TOKENIZER_FILE), END_ID, SEQUENCE_TOKENS
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_clusters(read_corpus_table(spark, folder)).select(
        "doc_id", "n_shingles", "component_id"
    )


NEAR_DUPLICATES_SQL = f"""
    WITH RECURSIVE sets AS MATERIALIZED (
        SELECT doc_id, list_distinct([array_to_string(words[i + 1:i + 5], ' ')
                                      FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
        FROM (SELECT doc_id, regexp_extract_all({_LOWER_CASED}, '{_NOT_WHITE_SPACE}') AS words FROM documents)),
    members AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id AS here, b.doc_id AS there FROM members a JOIN members b USING (shingle)
        GROUP BY 1, 2, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
    reached(doc_id, here) AS (
        SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, there FROM reached JOIN links USING (here))
    SELECT doc_id, n_shingles, min(here) AS component_id
    FROM (SELECT doc_id, len(shingles) AS n_shingles FROM sets) JOIN reached USING (doc_id) GROUP BY 1, 2"""


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the credentials found in each document, with counts of likely live secrets and widely copied examples.

    For base kinds, the span covers the full match, so an assignment's span starts at the variable name. For other
    kinds, it covers only the secret.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def to_sortable_span(finding: Column) -> Column:
        start = when(
            finding["kind"].isin(*BASE_KINDS), finding["match_start"]
        ).otherwise(finding["start"])
        kind_order = array_position(lit(list(KINDS)), finding["kind"])
        return struct(
            start,
            kind_order,
            concat_ws(":", finding["kind"], start, finding["end"]).alias("label"),
        )

    def format_spans(findings: Column) -> Column:
        return array_join(
            sort_array(transform(findings, to_sortable_span))["label"], ","
        )

    return scan_secrets(read_corpus_table(spark, folder)).select(
        "doc_id",
        *[
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_findings("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        *[
            size(filter_findings("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ],
    )
