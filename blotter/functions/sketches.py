"""Mergeable sketches for approximate distinct counts.

DataSketches HLL sketches (``hll_sketch_agg``) are built per task, merged during the
shuffle and only then estimated; with ``lg_k = 14`` the relative standard error is
about 0.8%, and small cardinalities are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_LG_K = 14
_SKETCHABLE = (T.IntegerType, T.LongType, T.BinaryType)


def sketch_input(c: str, dtype: T.DataType) -> Column:
    """The value as a sketchable type: integers and bytes as they are, others as text after a constant character.

    Sketches leave empty strings out; the character before each text lets them count.
    """
    return F.col(c) if isinstance(dtype, _SKETCHABLE) else F.concat(F.lit("="), F.col(c).cast("string"))


def distinct_estimate(c: str, dtype: T.DataType, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-null values of column ``c``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(c, dtype), lg_k)).cast("double")
