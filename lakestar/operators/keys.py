"""Dense surrogate keys that scale: no single-partition ROW_NUMBER over a table.

``assign_dense_keys`` numbers rows 1..N (plus an offset) in a total order.  The order is cut
into blocks of natural ids, each numbered by its own window task; a running sum of the block
sizes gives each block its first key.  The same plan serves every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

#: Natural ids that fall into one block.
IDS_PER_BLOCK = 1 << 18


def max_surrogate_key(dim: DataFrame, key: str) -> DataFrame:
    """One row, column ``max_key``: the highest key issued, 0 for an empty dimension."""
    return dim.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("max_key"))


def assign_dense_keys(df: DataFrame, order_cols: list[str], key_col: str, offset: int = 0,
                      counted: DataFrame | None = None,
                      ids_per_block: int = IDS_PER_BLOCK) -> DataFrame:
    """Add ``key_col`` = offset + position (1-based) of each row in ``order_cols`` order.

    ``order_cols`` must be non-null and order the rows totally, or keys of tied rows are
    arbitrary.  The first whole-number column among them is the natural id; a block is a
    range of ids together with one value of each column before it.  ``counted`` may name a
    cheaper frame with the same rows to take the block sizes from, such as the records before
    names were joined to them.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}
    at = next(i for i, c in enumerate(order_cols) if isinstance(kinds[c], IntegralType))
    before, natural_id = order_cols[:at], order_cols[at]
    block: Column = F.floor(F.col(natural_id) / ids_per_block).cast("long")

    sizes = (df if counted is None else counted).groupBy(*before, block.alias("_block")).agg(
        F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(*before, "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*before, "_block", (
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + F.lit(offset)).alias("_start"))
    within = Window.partitionBy(*before, "_block").orderBy(*order_cols)
    return (df.withColumn("_block", block).join(starts, [*before, "_block"])
            .withColumn(key_col, (F.col("_start") + F.row_number().over(within)).cast("long"))
            .select(*df.columns, key_col))
