"""Cluster near duplicates with an exact Jaccard self-join on word shingles, using parity sketches.

1. Prefix filtering: matching sets differ in few shingles, so their sketches differ in few cells. By the pigeonhole
   principle, if every set selects one more cell than that in the same global order, any matching pair shares a cell.
   Selecting the rarest cells keeps boilerplate out of the join and leaves most documents without any candidate.
2. Bucketing: sets that select a cell are grouped in its bucket (``home``), keyed by one of the texts containing the
   cell. Near duplicates share many cells but few buckets.
3. Verification: within a bucket, the Hamming distance between bit sketches prunes most pairs. The rest are verified on
   their shingles unless already connected. Only edges that merge clusters are emitted, so edges never outnumber sets.
4. Skew handling: a bucket too large for one task is split into blocks. Every block is first compared with block 0,
   which connects most of a group of duplicates in linear time. Sets still outside the largest cluster are then compared
   with every block, so no match is missed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from cashtide.llm.arrays import iter_chunks, build_list_array, lengths_to_offsets
from cashtide.llm.documents import (
    KEY,
    KEY_SCHEMA,
    select_keyed_text,
    select_one_row_per_key,
)
from cashtide.llm.parity_sketches import (
    SimilarityConfig,
    build_bit_sketches,
    build_shingle_sets,
    build_sketch_cells,
)
from cashtide.llm.shuffles import join_split, find_duplicate_keys, settled
from cashtide.scaling.components import find_connected_components

BLOCK_SHINGLES = 2**17
# Smaller sets are weighted as this size, which bounds the number of sets in a block.
MIN_SET_WEIGHT = 256


def find_near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Find connected components of documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Text is split on ASCII whitespace, with A-Z lower-cased; a text shorter than ``shingle_words`` words is one shingle.
    The result has one row per input row: ``doc_id``, ``KEY``, ``n_shingles``, ``component_id`` (the smallest id in the
    cluster) and ``is_first``, which flags the document with that id.

    Null texts and texts without words never match, and texts may have any length. Null ids sort last. Different texts
    with the same id are separate documents, ordered by hash; duplicate rows count as one document. Other columns are
    ignored, and empty input returns no rows. ``block_shingles`` bounds memory use and does not affect the result.
    Below about 65 percent the result is still exact, but unrelated sets start to become candidate pairs.
    """
    similarity = SimilarityConfig(shingle_words, min_percent)
    # Exact duplicates share one graph node from here on.
    texts = select_keyed_text(docs).withColumn("node", unhex(sha2("text", 256)))
    # The candidates grow with the corpus, so always use a sort-merge join rather than a broadcast.
    buckets = settled(_assign_candidate_buckets(texts, similarity)).hint("merge")
    candidates = (
        texts.join(buckets, "text_key")
        .select("node", "homes", "text")
        .dropDuplicates(["node"])
    )
    schema = "node binary, homes array<long>, shingles array<long>"
    shingle_sets = settled(
        candidates.mapInArrow(partial(_with_shingles, similarity=similarity), schema)
    )
    roots = _find_clusters(shingle_sets, similarity, block_shingles)

    schema = f"doc_id long, {KEY_SCHEMA}, node binary, n_shingles long"
    with_counts = texts.mapInArrow(
        partial(_with_shingle_counts, similarity=similarity), schema
    ).join(roots, "node", "left")
    singleton_root = concat_ws(" ", *KEY).cast("binary")
    root = when(col("n_shingles") > 0, coalesce("root", "node")).otherwise(
        singleton_root
    )
    clustered = settled(
        with_counts.select("doc_id", *KEY, "n_shingles", root.alias("root"))
    )
    representatives = clustered.groupBy("root").agg(
        F.min(struct(*KEY, "doc_id")).alias("first")
    )
    return join_split(clustered, representatives, ["root"]).selectExpr(
        "doc_id",
        *KEY,
        "n_shingles",
        "first.doc_id AS component_id",
        "first.id_key = id_key AND first.text_key = text_key AS is_first",
    )


def drop_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Keep one unchanged row per cluster from :func:`find_near_duplicate_clusters`, choosing the first document."""
    return select_one_row_per_key(
        docs, find_near_duplicate_clusters(docs, **settings).filter("is_first")
    )


def _assign_candidate_buckets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the buckets (``homes``) of the prefix cells of each text that may match another."""

    def compute_cells(df: DataFrame) -> DataFrame:
        schema = "text_key long, band long, key long, n_spare long"
        return df.mapInArrow(partial(_cells, similarity=similarity), schema)

    # Cells that occur once are the rarest but yield no candidates. Of the rest, drop the n_spare most frequent.
    prefix_buckets = expr(
        "array_distinct(slice(cells, 1, greatest(size(cells) - n_spare, 0)).home)"
    )
    assignments = settled(
        find_duplicate_keys(
            texts.select("text_key", "text"), compute_cells, col("text_key")
        )
        .groupBy("text_key", "band", "n_spare")
        .agg(sort_array(collect_set(struct("frequency", "key", "home"))).alias("cells"))
        .select("text_key", explode(prefix_buckets).alias("home"))
    )
    shared_buckets = (
        assignments.groupBy("home")
        .agg((F.min("text_key") < F.max("text_key")).alias("meet"))
        .filter("meet")
    )
    return (
        join_split(assignments, shared_buckets, ["home"])
        .groupBy("text_key")
        .agg(collect_set("home").alias("homes"))
    )


def _find_clusters(
    shingle_sets: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return ``(node, root)`` for each node that is connected to a smaller node."""
    weight = (
        f"least(greatest(size(shingles), {MIN_SET_WEIGHT}), {block_shingles}) AS weight"
    )
    members = shingle_sets.selectExpr(
        "node", "shingles", weight, "explode(homes) AS home"
    )
    bucket_sizes = settled(
        members.groupBy("home").agg(
            ceil(F.sum("weight") / block_shingles).alias("n_blocks")
        )
    )

    first_pass_columns = {
        "root": col("node"),
        "block": _hash_to_block(col("n_blocks")),
        "n_probes": lit(1),
    }
    edges = _links(
        members.join(bucket_sizes, "home").withColumns(first_pass_columns), similarity
    )
    roots = find_connected_components(edges, join_split)
    oversized_buckets = bucket_sizes.filter("n_blocks > 1")
    if oversized_buckets.isEmpty():
        return roots

    remaining = members.join(oversized_buckets, "home", "left_semi").join(
        roots, "node", "left"
    )
    remaining = settled(remaining.withColumn("root", coalesce("root", "node")))
    merged = find_connected_components(
        _links(_assign_probe_blocks(remaining, block_shingles), similarity), join_split
    )
    remapped = roots.join(
        merged.selectExpr("node AS root", "root AS new_root"), "root", "left"
    )
    return remapped.selectExpr("node", "coalesce(new_root, root) AS root").union(merged)


def _assign_probe_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Split each bucket into blocks so that the first ``n_probes`` hold the members outside its largest cluster."""
    cluster_weights = members.groupBy("home", "root").agg(
        F.sum("weight").alias("weight")
    )
    layouts = (
        cluster_weights.groupBy("home")
        .agg(
            F.max(struct("weight", "root")).alias("largest"),
            F.sum("weight").alias("total"),
        )
        .filter("total > largest.weight")
        .selectExpr(
            "home",
            "largest",
            f"ceil((total - largest.weight) / {block_shingles}) AS n_probes",
        )
    )
    n_probes = col("n_probes")
    n_other_blocks = ceil(col("largest.weight") / block_shingles)
    block = when(
        expr("root = largest.root"), n_probes + _hash_to_block(n_other_blocks)
    ).otherwise(_hash_to_block(n_probes))
    return join_split(members, layouts, ["home"]).withColumns(
        {"block": block, "n_blocks": n_probes + n_other_blocks}
    )


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _links(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find edges between roots by comparing each of a bucket's first ``n_probes`` blocks with all of its blocks."""
    paired_blocks = expr(
        "explode(sequence(0, IF(block < n_probes, n_blocks, n_probes) - 1))"
    )
    tiles = members.withColumn("other", paired_blocks).selectExpr(
        "home",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block",
        "root",
        "shingles",
    )
    grouped = tiles.groupBy("home", "low", "high")
    return grouped.applyInArrow(
        lambda tile: _link_clusters_in_tile(tile, similarity), "a binary, b binary"
    )


def _link_clusters_in_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Merge matching clusters in a tile (a pair of blocks) and return edges to each merged cluster's smallest root."""
    shingle_lists = tile["shingles"].combine_chunks()
    shingles = shingle_lists.flatten().to_numpy()
    sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    shingle_sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
    sketches = build_bit_sketches(shingles, sizes)
    roots, initial_labels = np.unique(tile["root"].to_numpy(), return_inverse=True)
    labels = initial_labels.copy()
    block = tile["block"].to_numpy()

    low_rows = np.flatnonzero(block == tile["low"][0].as_py())
    for row in np.flatnonzero(block == tile["high"][0].as_py()):
        candidates = low_rows[
            (labels[low_rows] != labels[row])
            & ((block[low_rows] != block[row]) | (low_rows < row))
        ]
        distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
            axis=1, dtype=np.int64
        )
        is_close = similarity.allows(distances, sizes[candidates] + sizes[row])
        candidates = candidates[is_close][np.argsort(distances[is_close])]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            n_different = len(
                np.setxor1d(
                    shingle_sets[row], shingle_sets[candidate], assume_unique=True
                )
            )
            if similarity.allows(n_different, sizes[row] + sizes[candidate]):
                min_label, max_label = sorted(labels[[row, candidate]])
                labels[labels == max_label] = min_label
                candidates = candidates[labels[candidates] != min_label]
    changed = labels != initial_labels
    return pa.table(
        [
            pa.array(roots[endpoints[changed]], pa.binary())
            for endpoints in (initial_labels, labels)
        ],
        names=["a", "b"],
    )


def _cells(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, unique_indices = np.unique(batch["text_key"].to_numpy(), return_index=True)
        for chunk in iter_chunks([batch.take(unique_indices)]):
            cells = build_sketch_cells(
                *build_shingle_sets(chunk["text"], similarity.shingle_words), similarity
            )
            yield pa.record_batch(
                {"text_key": chunk["text_key"].take(cells.pop("row"))} | cells
            )


def _with_shingles(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles, sizes = build_shingle_sets(chunk["text"], similarity.shingle_words)
        yield chunk.drop_columns("text").append_column(
            "shingles", build_list_array(shingles.view(np.int64), sizes)
        )


def _with_shingle_counts(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        _, sizes = build_shingle_sets(chunk["text"], similarity.shingle_words)
        yield chunk.drop_columns("text").append_column("n_shingles", pa.array(sizes))
