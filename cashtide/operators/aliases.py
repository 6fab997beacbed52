"""Group alternative spellings of a counterparty name by fuzzy matching.

Two names match if their normalised forms are equal, or meet a minimum length and are at edit distance 1 (one code
point inserted, deleted or substituted). Each group is a connected component of the match graph. To avoid pairwise
comparison, matches are found through shared deletion variants: the name with at most one code point removed.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lower,
    negate,
    pandas_udf,
    regexp_replace,
    struct,
    trim,
    when,
    xxhash64,
)

from cashtide.operators.flows import aggregate_flows
from cashtide.scaling.components import find_connected_components
from cashtide.scaling.joins import join_lookup
from cashtide.scaling.scratch import staged
from cashtide.scaling.sizes import repartition_if_small

MIN_TYPO_LENGTH = 12

# Delete the code point at 1-based position ``gap`` from ``form``; gap 0 leaves it unchanged.
_DELETION_VARIANT_EXPR = "IF(gap = 0, form, overlay(form PLACING '' FROM gap FOR 1))"


def normalize_name(name: Column | str) -> Column:
    """Normalise a name to lower-case Unicode NFC, collapsing and trimming whitespace."""

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return trim(regexp_replace(lower(normalize_nfc(name)), r"(?U)\s+", " "))


def counterparty_alias_groups(
    movements: DataFrame, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Map each spelling to its group's canonical (most frequent) spelling, spelling count and gross volume."""
    totals = aggregate_flows(
        movements.where("counterparty IS NOT NULL"),
        ["counterparty"],
        ["n_rows", "volume"],
    )
    spellings = staged(totals.withColumn("form", normalize_name("counterparty")))

    # Identify each form by its most frequent spelling, so a component's minimum node gives the canonical name.
    most_frequent = F.min(
        struct(negate("n_rows").alias("rarity"), col("counterparty").alias("name"))
    )
    forms = staged(
        spellings.groupBy("form").agg(
            most_frequent.alias("node"),
            count("*").alias("n_spellings"),
            F.sum("volume").alias("volume"),
        )
    )
    components = find_connected_components(
        _find_typo_edges(forms.where(length("form") >= min_length))
    )
    resolved = forms.join(components, "node", "left").withColumn(
        "canonical_name", coalesce("root.name", "node.name")
    )
    groups = resolved.groupBy("canonical_name").agg(
        F.sum("n_spellings").alias("n_spellings"), F.sum("volume").alias("group_volume")
    )
    members = join_lookup(
        spellings.select("counterparty", "form"),
        resolved.select("form", "canonical_name"),
        ["form"],
    )
    return join_lookup(members.drop("form"), groups, ["canonical_name"])


def _find_typo_edges(forms: DataFrame) -> DataFrame:
    """Build edges that connect all normalised forms at edit distance 1, with at most one edge per variant.

    Variants are shuffled as hashes; only those whose hash is shared with another form are rebuilt and compared
    as strings. The number of forms sharing a variant is bounded by the number of possible single edits of a name.
    """
    hashed_forms = forms.select("form", "node", xxhash64("form").alias("form_key"))
    hash_window = Window.partitionBy("variant_key")
    candidates = (
        repartition_if_small(hashed_forms, "form_key")
        .selectExpr("form", "form_key", "explode(sequence(0, length(form))) AS gap")
        .selectExpr(
            "form_key", "gap", f"xxhash64({_DELETION_VARIANT_EXPR}) AS variant_key"
        )
        .withColumn(
            "shared",
            F.min("form_key").over(hash_window) != F.max("form_key").over(hash_window),
        )
        .where("shared")
    )
    variants = candidates.join(hashed_forms, "form_key").selectExpr(
        "node", "gap", f"{_DELETION_VARIANT_EXPR} AS variant"
    )
    deletion_match = F.min(when(col("gap") == 0, col("node"))).over(
        Window.partitionBy("variant")
    )
    substitution_match = F.min("node").over(Window.partitionBy("variant", "gap"))
    return variants.select(
        col("node").alias("a"), coalesce(deletion_match, substitution_match).alias("b")
    )
