"""Column expressions for labels and free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    isnotnull,
    lower,
    regexp_replace,
    upper,
    when,
)

from cashtide.conventions import CURRENCIES, DIRECTIONS

# The lookbehind keeps matching linear on long runs of internal whitespace.
_OUTER_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITE_SPACE, "")


def clean_direction(direction: Column) -> Column:
    """Lowercase and strip a direction. Values that are already normalized skip the regex."""
    return when(direction.isin(*DIRECTIONS), direction).otherwise(
        strip(lower(direction))
    )


def clean_currency(currency: Column) -> Column:
    """Uppercase and strip a currency code. Values that are already normalized skip the regex."""
    return when(currency.isin(*CURRENCIES), currency).otherwise(strip(upper(currency)))


def describe_movement(product_name: Column | str, counterparty: Column | str) -> Column:
    """Build the standard ``product - counterparty`` description, skipping nulls. Return null if both are null."""
    has_name = isnotnull(coalesce(product_name, counterparty))
    return when(has_name, concat_ws(" - ", product_name, counterparty))
