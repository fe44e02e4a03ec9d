"""Mergeable, bounded-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, theta_sketch_agg

from gemtally.functions.columns import ColumnOrName

# 2**14 buckets give a standard error of about 0.8%, so a 5% error is extremely unlikely.
SKETCH_BITS = 14


def hll_sketch(value: ColumnOrName) -> Column:
    """Build a HyperLogLog sketch of a group's distinct values. It uses at most 16 KB and supports unions."""
    return hll_sketch_agg(value, SKETCH_BITS)


def theta_sketch(value: ColumnOrName) -> Column:
    """Build a theta sketch of a group's distinct values. It is larger than HLL but also supports intersections."""
    return theta_sketch_agg(value, SKETCH_BITS)
