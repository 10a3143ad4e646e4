"""Unions and skew-tolerant joins."""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from rainshed.storage.scratch import stage

COMBINATIONS_PER_CELL = 50_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def skew_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames where ``df`` may be heavily skewed on the join key.

    AQE splits a join's skewed partitions only if both sides come directly from a shuffle. A side
    that was just aggregated by the join key is not shuffled again, which leaves the hot key in a
    single task. Also joining on the key's hash forces that shuffle and re-enables skew handling.
    """
    if any(dict(df.dtypes)[key] != dict(other.dtypes)[key] for key in on):
        raise TypeError(
            f"The keys {on} must have the same types on both sides to hash alike"
        )
    left, right = (side.withColumn("_hash", xxhash64(*on)) for side in (df, other))
    return left.join(right, ["_hash", *on], how).drop("_hash")


def grid_join(
    tables: Sequence[DataFrame], key: str, per_cell: int = COMBINATIONS_PER_CELL
) -> DataFrame:
    """Left-join the first table to all the others, salting keys with a large fan-out.

    Such a key's row combinations are split into a grid of cells with one axis per table. Each row
    is hashed to a bucket on its table's axis and replicated along the other axes, so the cells can
    be joined in parallel.
    """
    axes = range(len(tables))
    tagged_keys = union_all(
        df.select(key, lit(n).alias("axis")) for n, df in enumerate(tables)
    )
    counts = [greatest(count_if(col("axis") == n), lit(1)).cast("double") for n in axes]
    num_fanout_axes = greatest(sum((count > 1).cast("int") for count in counts), lit(1))
    shape = array(
        *(ceil(count / F.pow(lit(per_cell), 1 / num_fanout_axes)) for count in counts)
    )
    grids = tagged_keys.groupBy(key).agg(
        when(prod(counts) > per_cell, shape).alias("_grid")
    )
    grids = stage(grids.dropna(), "grids")

    def replicate_to_cells(axis: int) -> DataFrame:
        df = tables[axis]
        sizes = [coalesce(col("_grid")[n], lit(1)) for n in axes]
        stride = prod(sizes[:axis], start=lit(1))
        bucket = pmod(xxhash64(*df.columns), sizes[axis])
        cells = transform(
            sequence(lit(0), prod(sizes[axis + 1 :], start=stride) - 1),
            lambda n: (n - n % stride) * sizes[axis] + bucket * stride + n % stride,
        )
        return (
            df.join(grids, key, "left")
            .withColumn("_cell", explode(cells))
            .drop("_grid")
        )

    # An explicit partition count stops AQE from coalescing partitions because their input is small.
    num_partitions = int(
        tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    joined = replicate_to_cells(0).repartition(num_partitions, key, "_cell")
    for axis in axes[1:]:
        joined = joined.join(replicate_to_cells(axis), [key, "_cell"], "left")
    return joined.drop("_cell")
