"""Neighbouring rows in order per key, without putting a whole key in one task.

``lag``/``lead`` over ``Window.partitionBy(key)`` gathers every row of a key
into one task.  Here the window runs within buckets of ``bucket_width``
order values, and the rows at a bucket's edge take their neighbour from a
per-(key, bucket) summary, looked up with a second, much smaller window over
the key's buckets.  No group is larger than one bucket or the number of
buckets of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbour_in_order(rows: DataFrame, keys: list, order: str, value: str, direction: str = "previous",
                       bucket_width: int = 4096, name: str | None = None) -> DataFrame:
    """Add the ``value`` of the previous (or next) row of the same key by ``order``.

    ``rows`` holds one row per (key, order).  The new column is
    ``prev_<value>`` or ``next_<value>`` unless ``name`` is given.
    """
    prev = direction == "previous"
    out_name = name or (f"prev_{value}" if prev else f"next_{value}")
    b = rows.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(F.col(order) if prev else F.col(order).desc())
    b = b.withColumn("_in", F.lag(value).over(w_in)).withColumn("_rn", F.row_number().over(w_in))
    edge = F.max_by(F.col(value), F.col(order)) if prev else F.min_by(F.col(value), F.col(order))
    summary = b.groupBy(*keys, "_bucket").agg(edge.alias("_edge"))
    w_b = Window.partitionBy(*keys).orderBy(F.col("_bucket") if prev else F.col("_bucket").desc())
    carry = summary.withColumn("_carry", F.lag("_edge").over(w_b)).drop("_edge")
    out = b.join(carry, [*keys, "_bucket"], "left")
    return out.withColumn(out_name, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_in"))).drop(
        "_bucket", "_in", "_rn", "_carry"
    )
