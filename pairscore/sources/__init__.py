"""Input readers and output sinks."""

from pairscore.sources.tables import (
    read_judged_pairs,
    read_product_attributes,
    read_product_descriptions,
    read_query_pairs,
    read_table,
    table_path,
)

__all__ = [
    "read_judged_pairs",
    "read_product_attributes",
    "read_product_descriptions",
    "read_query_pairs",
    "read_table",
    "table_path",
]
