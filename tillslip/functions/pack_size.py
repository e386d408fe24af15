"""Parse pack sizes such as ``400g``, ``1.5 L`` or ``6x250ml`` from product names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillslip.functions.text import NOT_SPACE, extract_or_null

_SIZE_PATTERN = rf"(?i)(?<!{NOT_SPACE})(?:([0-9]++)x)?([0-9]++(?:\.[0-9]++)?) ?(g|kg|ml|l|pk)(?!{NOT_SPACE})"


def extract_last_size(product_name: Column) -> Column:
    """Return the last pack size in a product name in lowercase, or null if there is none."""
    return F.lower(
        F.try_element_at(
            F.regexp_extract_all(product_name, F.lit(_SIZE_PATTERN), 0), F.lit(-1)
        )
    )


def base_unit(size: Column) -> Column:
    """Return the base unit used to compare pack sizes: ``kg``, ``l`` or ``piece``."""
    return (
        F.when(size.endswith("g"), "kg")
        .when(size.endswith("l"), "l")
        .when(size.endswith("pk"), "piece")
    )


def base_quantity(size: Column) -> Column:
    """Convert a pack size to its total quantity, expressed in its ``base_unit``."""
    pack_count, quantity, raw_unit = (
        extract_or_null(size, _SIZE_PATTERN, group) for group in (1, 2, 3)
    )
    unit_divisor = F.when(raw_unit.isin("g", "ml"), 1000).otherwise(1)
    return (
        F.coalesce(pack_count.cast("double"), F.lit(1.0))
        * quantity.cast("double")
        / unit_divisor
    )
