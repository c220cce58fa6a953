"""Mix sources to target weights by thresholds on a hash, without sorting.

Every document has a fixed pseudo-random hash. A source that needs a share of its
words takes the documents whose hash lies below a threshold. The threshold is found
from histograms: words are summed by source and leading hash bits, the bucket in
which the budget runs out is refined by the next bits, and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import WORDS, materialize, row_key

#: Hash bits of one histogram level, and the number of levels; together they tell 2**48 documents apart.
LEVEL_BITS, LEVELS = 12, 4


def capped_targets(sizes: DataFrame, total: float, max_repeats: float) -> DataFrame:
    """Share ``total`` among sources by ``weight``, none above ``max_repeats`` times its ``source_size``.

    What a capped source cannot take is shared among the others by weight, until none
    is above its cap. ``sizes`` has one row per source: ``source_key``, ``source_size``
    and ``weight``. Adds ``target``. A source of weight 0 or without words gets 0.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    level = 0.0  # words for each unit of weight; it only rises, as every new cap frees words for the others
    while True:
        capped = cap <= F.col("weight") * F.lit(level)
        free, weight = sizes.agg(
            F.lit(float(total)) - F.coalesce(F.sum(F.when(capped, cap)), F.lit(0.0)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if not weight or free / weight <= level * (1 + 1e-12):
            share = F.least(cap, F.col("weight") * F.lit(level if weight else float("inf")))
            return sizes.withColumn("target", F.when(F.col("weight") > 0, share).otherwise(0.0))
        level = free / weight


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: float, max_repeats: int = 2, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Decide how often each document enters a mixture of ``budget`` times all words.

    ``weights`` has ``source`` and ``weight`` (a null source is a source too). Returns,
    for each row of ``docs``: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (both of its source), ``copies``, ``taken`` (words times copies) and
    ``row_key``.

    A source takes whole rounds of all its documents, then a last part of them below
    the hash threshold whose sum comes nearest to the target. Repeated rows have one
    hash and are taken together. A null text has no words.
    """
    def source_key(name):
        return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))  # never null, so that it can be joined on

    rows = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), source_key(source_col).alias("source_key"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
            row_key(id_col, text_col).alias("row_key"),
        ).withColumn("hash", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key"), 64 - LEVEL_BITS * LEVELS)),
        "document-sizes",
    )
    sizes = materialize(rows.groupBy("source_key").agg(F.sum("size").alias("source_size")), "source-sizes")
    given = weights.select(source_key("source").alias("source_key"), F.col("weight").cast("double").alias("weight"))
    sizes = materialize(sizes.join(given, "source_key", "left").fillna(0.0, ["weight"]), "weighted-sources")
    total = sizes.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    targets = capped_targets(sizes, budget * total, max_repeats)

    # Whole rounds first; what is left of the budget is searched for along the hash.
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0).cast("long"))
    left = (F.col("target") - F.col("rounds") * F.col("source_size")).alias("left")
    bounds = materialize(targets.withColumn("rounds", rounds).select("*", left), "targets")
    first = _thresholds(rows, bounds.select("source_key", "left"))
    # A long document at the threshold may leave a gap: later documents that fit into it fill it.
    first = first.select("source_key", F.col("at").alias("first_at"), F.col("left").alias("gap"))
    rest = rows.join(first, "source_key").where((F.col("hash") > F.col("first_at")) & (F.col("size") <= F.col("gap")))
    second = _thresholds(rest.select(*rows.columns), first.select("source_key", F.col("gap").alias("left")))
    # The document at the second threshold is taken if that comes nearer to the target than leaving it out.
    second = second.select("source_key", (F.col("at") + (F.col("last") <= 2 * F.col("left")).cast("long")).alias("second_at"))
    limits = materialize(
        bounds.drop("left", "weight").join(first, "source_key", "left").join(second, "source_key", "left"), "thresholds"
    )
    fills = (F.col("hash") > F.col("first_at")) & (F.col("size") <= F.col("gap")) & (F.col("hash") < F.coalesce("second_at", F.lit(1 << 62)))
    once_more = F.coalesce((F.col("hash") < F.col("first_at")) | fills, F.lit(False)).cast("long")
    # Documents without words fit into any budget, even that of a source that is taken in full.
    copies = F.least(F.col("rounds") + once_more, F.lit(max_repeats).cast("long")).alias("copies")
    return rows.join(limits, "source_key").select(
        "doc_id", "source", "size", "source_size", "target", copies, (F.col("size") * copies).alias("taken"), "row_key"
    )


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source, the hash ``at`` which the words of ``rows``, summed by rising hash, exceed the budget ``left``.

    Returns ``source_key``, ``at``, ``left`` (budget not used below that hash) and ``last`` (words
    at it). A source whose rows all fit has no row. Each level sums one bucket of the level before.
    """
    found = budgets.withColumn("at", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        inside = rows.join(found.select("source_key", "at", "left"), "source_key").where(
            F.shiftright("hash", shift + LEVEL_BITS) == F.col("at")
        )
        histogram = inside.groupBy("source_key", "left", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("last"))
        upto = F.sum("last").over(Window.partitionBy("source_key").orderBy("bucket"))
        crossing = histogram.withColumn("upto", upto).where("upto > left").groupBy("source_key").agg(
            F.min_by(F.struct(F.col("bucket").alias("at"), (F.col("left") - F.col("upto") + F.col("last")).alias("left"), "last"), "bucket").alias("x")
        )
        found = materialize(crossing.select("source_key", "x.*"), "hash-thresholds")
    return found


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """Weights ``cycle``, repeating, for the sources in code-point order; a null source comes last.

    The window sees one row per source name, not the documents.
    """
    names = materialize(docs.select(F.col(source_col).alias("source")).distinct(), "sources")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return names.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), ((place - 1) % len(cycle) + 1).cast("int")))
