"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing downstream filters to reuse computed columns instead of recomputing them.

    Spark pushes a filter below a projection by inlining the column's whole expression, which
    would reparse a payload for every field the filter references. It cannot push a filter
    through a generator.
    """
    return df.select(inline(array(struct(*df.columns))))
