"""Global positions in a sort order, computed without a single-task window."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeystats.sources.sinks import cut_lineage


def weighted_positions(df: DataFrame, order: Sequence[Column | str], weight: str) -> DataFrame:
    """``df`` sorted by ``order`` with ``_start``: the total ``weight`` of all earlier rows.

    Spark range-partitions and sorts the rows and checkpoints them, so every
    later pass sees the same partitions. Each row's start is the weight of the
    earlier partitions (one small row per partition) plus a running sum inside
    its own partition; no task ever holds more than one partition.
    """
    ordered = cut_lineage(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()))
    totals = ordered.groupBy("_pid").agg(F.sum(weight).alias("_w"))
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_w").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
    )
    before = F.sum(weight).over(Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    local = ordered.withColumn("_before", F.coalesce(before, F.lit(0)))
    return local.join(F.broadcast(offsets), "_pid").withColumn("_start", F.col("_offset") + F.col("_before")).drop(
        "_pid", "_offset", "_before")


class SpreadRows:
    """Rows sorted by group and then by ``order`` over all tasks, for running totals over groups of any size.

    The rows are sorted and checkpointed once. A running total is that of the row's own partition, combined with the
    totals that the group has in earlier partitions; only these, one row for each group and partition, are handled by group.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], order: str):
        self.by, self.order = list(by), order
        self.rows = cut_lineage(df.orderBy(*self.by, order).withColumn("_pid", F.spark_partition_id()))

    def running(self, rows: DataFrame, totals: Mapping[str, tuple[Callable[[Column], Column], Column, float]]) -> DataFrame:
        """``rows`` (these rows with further columns) with running totals up to each row and, as ``NAME_all``, the group's.

        ``totals`` names each by its aggregate function, what it takes and its value over no rows: F.sum and 0, or F.product and 1.
        """
        parts = rows.groupBy("_pid", *self.by).agg(*[f(value).alias(f"_part_{name}") for name, (f, value, _) in totals.items()])
        group = Window.partitionBy(*self.by)
        earlier = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        parts = parts.select(
            "_pid", *self.by, *[F.coalesce(f(f"_part_{name}").over(earlier), F.lit(none)).alias(f"_before_{name}") for name, (f, _, none) in totals.items()],
            *[f(f"_part_{name}").over(group).alias(f"{name}_all") for name, (f, _, _) in totals.items()],
        )
        here = Window.partitionBy("_pid", *self.by).orderBy(self.order).rowsBetween(Window.unboundedPreceding, 0)
        local = rows.withColumns({f"_here_{name}": F.coalesce(f(value).over(here), F.lit(none)) for name, (f, value, none) in totals.items()})
        joined = local.join(parts, ["_pid", *self.by])
        combined = {name: F.col(f"_before_{name}") * F.col(f"_here_{name}") if none else F.col(f"_before_{name}") + F.col(f"_here_{name}") for name, (_, _, none) in totals.items()}
        return joined.withColumns(combined).drop(*[f"_{kind}_{name}" for name in totals for kind in ("here", "before")])
