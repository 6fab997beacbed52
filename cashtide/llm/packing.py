"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

The method is from Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem" (1999), with
the longest piece fixed first as Fleszar and Hindi (2002) propose. A subset-sum table, stored as an integer bitset,
finds the remaining lengths that come closest to filling each sequence.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from cashtide.llm.documents import get_unused_column_name
from cashtide.llm.shuffles import settled
from cashtide.llm.tokens import tokenize_pieces

POOL_PIECES = 2**13


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Build training sequences with ``sequence_id``, ``n_tokens``, unpadded ``ids`` and their source ``pieces``.

    A document is split only if it exceeds the sequence capacity. See :func:`tokenize_pieces` for edge cases.
    """
    packed = pack_pieces(
        tokenize_pieces(docs, tokenizer_path, end_id, capacity), capacity
    )
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .withColumn(
            "ids", aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
        )
        .withColumn(
            "pieces", transform("pieces", lambda piece: piece.dropFields("ids"))
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Pieces are hash-partitioned by row ID, regardless of content, into pools of about ``pool_pieces``. Each pool is
    packed independently using only the ``length`` column. Results are deterministic for the same input and
    partitioning. Sequence IDs are unique but not consecutive.

    Duplicate rows are packed separately, and a null length counts as zero. A negative length or one over ``capacity``
    raises ``ValueError``. Existing ``sequence_id`` and ``offset`` columns are replaced, all other columns are
    preserved, and empty input returns an empty DataFrame.
    """
    row_id_col = get_unused_column_name(pieces, "number")
    # Materialize the row IDs so that a task retry cannot change them.
    indexed = settled(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    n_pieces, n_invalid = indexed.agg(
        F.count("*"), count_if(~col("length").between(0, capacity))
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have a length outside 0 to {capacity}")
    n_pools = max(round(n_pieces / pool_pieces), 1)

    def assign_sequences(pool_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        row_ids, sequences, offsets = zip(*_pack_pool(rows.sort_by("number"), capacity))
        sequence_ids = [
            sequence * n_pools + pool_key[0].as_py() for sequence in sequences
        ]
        return pa.table(
            {row_id_col: row_ids, "sequence_id": sequence_ids, "offset": offsets}
        )

    lengths = indexed.selectExpr(
        f"{row_id_col} AS number", "CAST(coalesce(length, 0) AS long) AS length"
    )
    pools = lengths.withColumn("pool", pmod(xxhash64("number"), lit(n_pools))).groupBy(
        "pool"
    )
    assignments = pools.applyInArrow(
        assign_sequences, f"{row_id_col} long, sequence_id long, offset long"
    )
    return indexed.join(assignments, row_id_col).drop(row_id_col)


def find_min_slack_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield (pattern, repeats) pairs that cover ``counts``. A pattern maps length to piece count for one sequence."""
    remaining = dict(sorted(counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def solve_subset_sum(counts: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Return the count per length that maximizes the total within ``capacity``, preferring earlier lengths.

    Bit s of ``reachable`` is set if a subset of the lengths seen so far sums to s. Each step is recorded so that
    backtracking from the highest set bit recovers the counts.
    """
    reachable, capacity_mask = 1, (2 << capacity) - 1
    steps = []
    for length, count in counts.items():
        if reachable >> capacity:
            break
        if not 0 < length <= capacity:
            continue
        # Binary decomposition: groups of 1, 2, 4, ... pieces can represent any count.
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size

    selected: dict[int, int] = {}
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] = selected.get(length, 0) + group_size
            total -= length * group_size
    return selected


def _pack_pool(pool: pa.Table, capacity: int) -> Iterator[tuple[int, int, int]]:
    """Yield each piece's row ID, sequence index within the pool, and offset."""
    row_ids_by_length = defaultdict(list)
    for row_id, length in zip(pool["number"].to_pylist(), pool["length"].to_pylist()):
        row_ids_by_length[length].append(row_id)
    yield from ((row_id, 0, 0) for row_id in row_ids_by_length.pop(0, []))
    sequence = 0
    for pattern, repeats in find_min_slack_patterns(
        {length: len(ids) for length, ids in row_ids_by_length.items()}, capacity
    ):
        lengths = [
            length
            for length in sorted(pattern, reverse=True)
            for _ in range(pattern[length])
        ]
        for _ in range(repeats):
            offset = 0
            for length in lengths:
                yield row_ids_by_length[length].pop(), sequence, offset
                offset += length
            sequence += 1
