"""Dividing records into shards of near-equal size by sampled splitters.

Records are kept in key order: every shard is a contiguous range of keys. The boundaries
come from a size-weighted sample of the keys, so one pass over the records gives ranges of
about equal bytes. Exact sums per range then place the shard boundaries, and a range that is
overfull for its shard is subdivided record by record. A random number breaks ties between
equal keys, so records that repeat one key spread over as many ranges as their bytes need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.session import materialize

RANGES_PER_SHARD = 48  # ranges between splitters; more make the ranges, and so the tasks, smaller
SAMPLES_PER_RANGE = 4


def size_weighted_splitters(keyed: DataFrame, n_ranges: int, seed: int = 7) -> list:
    """``n_ranges - 1`` or fewer quantile boundaries of a size-weighted sample of ``_key``.

    Each record draws an exponential waiting time with its size as the rate; the records
    with the shortest times are a sample without replacement weighted by size. The sample's
    length depends on the number of ranges alone, so it fits the driver.
    """
    wait = -F.log(F.lit(1.0) - F.rand(seed)) / F.col("_size")
    sample = keyed.select("_key", wait.alias("_wait")).orderBy("_wait").limit(n_ranges * SAMPLES_PER_RANGE)
    keys = [row[0] for row in sample.orderBy("_key").select("_key").collect()]
    return [keys[i * len(keys) // n_ranges] for i in range(1, n_ranges) if keys]


def range_number(key: Column, splitters: Column, count: int) -> Column:
    """The number of splitters that are not above ``key``, by binary search."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(max(1, count.bit_length())))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(
            (at + step <= count) & (F.get(splitters, at + step - F.lit(1)) <= key), at + step
        ).otherwise(at),
    )


def shard_by_size(records: DataFrame, key: str, size: Column, n_shards: int) -> DataFrame:
    """``records`` with ``shard`` (0 to ``n_shards`` - 1), ``slot`` (gapless from 0 within the
    shard, in key order) and ``size``.

    A record belongs to the shard in which the middle of its bytes falls when all records
    stand in key order, so a shard's bytes differ from the mean by one record's size at
    most. A shard stays empty only where single records are larger than a whole shard.
    ``size`` must be positive. A null key sorts first; equal keys stand in random order. An
    empty table gives an empty result. Columns of ``records`` named as the new ones are replaced.
    """
    new = {"shard", "slot", "size"}
    kept = [c for c in records.columns if c not in new]
    # Written once: the random tie-breaker must be the same in every later pass.
    keyed = materialize(
        records.select(
            F.struct(*kept).alias("_record"),
            F.struct(F.col(key).isNotNull().alias("given"), F.col(key).alias("key"), F.rand(11).alias("tie")).alias("_key"),
            size.cast("long").alias("_size"),
        ),
        "shard-records",
    )
    spark = records.sparkSession
    n_ranges = n_shards * RANGES_PER_SHARD
    splitters = size_weighted_splitters(keyed, n_ranges)
    if not splitters:
        return keyed.select("_record.*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"), F.col("_size").alias("size"))
    table = spark.createDataFrame([(splitters,)], f"splitters array<{keyed.schema['_key'].dataType.simpleString()}>")
    ranged = keyed.withColumn("_splitters", table.scalar()).withColumn(
        "_range", range_number(F.col("_key"), F.col("_splitters"), len(splitters))
    ).drop("_splitters")

    # Exact bytes before each range. There are n_ranges rows at most, whatever the data.
    sums = ranged.groupBy("_range").agg(F.sum("_size").alias("bytes"))
    in_order = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "_range",
        F.coalesce(F.sum("bytes").over(in_order), F.lit(0)).alias("_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_range").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("_before") + F.sum("_size").over(inside)
    placed = (
        ranged.join(F.broadcast(starts), "_range")
        .withColumn("_middle", end * 2 - F.col("_size"))
        .withColumn("shard", F.expr(f"CAST(_middle * {n_shards} DIV (2 * _total) AS INT)"))
        .withColumn("_rank", F.row_number().over(Window.partitionBy("_range").orderBy("_key")))
    )
    # A range lies in one shard, or is divided among several: number the records of each part.
    parts = placed.groupBy("_range", "shard").agg(F.count(F.lit(1)).alias("rows"), F.min("_rank").alias("_first"))
    earlier = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "_range", "shard", "_first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_rows_before")
    )
    return placed.join(F.broadcast(parts), ["_range", "shard"]).select(
        "_record.*",
        "shard",
        (F.col("_rows_before") + F.col("_rank") - F.col("_first")).cast("long").alias("slot"),
        F.col("_size").alias("size"),
    )
