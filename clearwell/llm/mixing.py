"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

Each source's target is first filled deterministically with whole copies of all its documents. The
remainder is an unequal-probability sample without replacement. A document with inclusion
probability ``p`` draws a uniform ``u`` and is ranked by the odds ratio
``(u / (1 - u)) / (p / (1 - p))``. Documents are taken in ascending rank order up to a fixed sample
size, measured in the same unit as the targets.

Only each source's cutoff rank is computed, using a radix search over a narrow projection. Each
document's copy count then follows from that cutoff, so texts are neither sorted nor shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwell.functions.literals import constant, quoted
from clearwell.llm.frames import pack_rows, text_or_empty, unpack_rows
from clearwell.llm.texts import WORD_PATTERN
from clearwell.scale.groups import with_global_row_number
from clearwell.scale.hot_keys import join_nulls_equal
from clearwell.scale.lookup import Lookup
from clearwell.scale.scratch import stored

_RANK_BITS = 56
_DIGIT_BITS = 8


def word_count(text_column: str = "text") -> Column:
    """Return the number of words in the text, or 0 if it is null."""
    return F.regexp_count(text_or_empty(text_column), F.lit(WORD_PATTERN)).cast("long")


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code-point order, nulls last."""
    sources = docs.select(F.col(quoted(source_column)).alias("source")).distinct()
    numbered = with_global_row_number(
        sources, F.struct(F.isnull("source"), "source"), "place"
    )
    weight = constant([float(weight) for weight in cycle])[
        (F.col("place") - 1) % len(cycle)
    ]
    return numbered.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class Mixer:
    """Samples a weighted mix of sources whose size is ``share`` times the corpus size.

    Each document appears at most ``max_copies`` times. Any shortfall caused by this cap is
    redistributed to the other sources by weight. Within a source, a document's probability of an
    extra copy is proportional to ``size ** size_bias``: 0 samples uniformly, and the default
    slightly favours whole articles over fragments. The same ``seed`` and ids give the same mix.
    """

    share: float = 1.0
    max_copies: int = 3
    size_bias: float = 0.25
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "share must not be negative, and max_copies must be at least 1"
            )

    def allocate(self, docs: DataFrame, weights: DataFrame, size: Column) -> DataFrame:
        """Add ``size``, ``source_size``, ``target`` (per source) and ``copies`` to every row.

        ``weights`` has the columns ``source`` and ``weight``. Null is treated as a regular source.
        Sources without a weight and documents with a null or zero size get no copies. Each source's
        sampled size is within half a document of its target. Rows with the same id and size tie in
        rank and count as one document for that bound.
        """
        packed = pack_rows(
            docs,
            source=F.col(quoted(self.source_column)),
            size=F.greatest(size.cast("long"), F.lit(0)),
            draw=F.xxhash64(F.lit(self.seed), F.col(quoted(self.id_column))),
        )
        metadata = stored(packed.drop("row"))
        sources = _build_source_lookup(self._plan_sources(metadata, weights))
        eligible = sources.join(metadata.filter("size > 0")).filter("remainder > 0")
        cutoffs = _find_rank_cutoffs(
            eligible.select("source", "size", "remainder", self._rank().alias("rank"))
        )
        plan = _build_source_lookup(
            join_nulls_equal(sources.table, cutoffs, ["source"], "left")
        )

        is_sampled = F.coalesce(self._rank() <= F.col("cutoff"), F.lit(False))
        copies = F.when(
            F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int")
        )
        columns = {name: F.col(name) for name in ("size", "source_size", "target")}
        return unpack_rows(
            plan.join(packed, "left"), **columns, copies=copies.otherwise(0).cast("int")
        )

    def mix(self, docs: DataFrame, weights: DataFrame, size: Column) -> DataFrame:
        """Return each row of ``docs`` unchanged, repeated by its count from :meth:`allocate`."""
        keys = {
            "id": F.col(quoted(self.id_column)),
            "source": F.col(quoted(self.source_column)),
        }
        mixer = Mixer(self.share, self.max_copies, self.size_bias, self.seed, *keys)
        allocated = mixer.allocate(
            pack_rows(docs, **keys, size=size), weights, F.col("size")
        )
        return unpack_rows(
            allocated.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
        )

    def _importance(self) -> Column:
        return F.when(F.col("size") > 0, F.pow("size", F.lit(self.size_bias)))

    def _rank(self) -> Column:
        """Return the Pareto rank: ``q / (1 + q)`` for odds ratio ``q``, scaled to an integer."""
        probability = F.least(
            F.col("chance_per_importance") * self._importance(), F.lit(1.0)
        )
        uniform = (F.shiftrightunsigned(F.xxhash64("draw", "size"), 12) + 0.5) / 2.0**52
        q_numerator = uniform * (1 - probability)
        q_denominator = probability * (1 - uniform)
        return F.floor(q_numerator / (q_numerator + q_denominator) * 2.0**_RANK_BITS)

    def _plan_sources(self, df: DataFrame, weights: DataFrame) -> DataFrame:
        # Decimal sums are order-independent, which keeps reruns deterministic.
        mass = F.sum((self._importance() * F.col("size")).cast("decimal(28, 4)")).cast(
            "double"
        )
        sizes = df.groupBy("source").agg(
            F.sum("size").alias("source_size"), mass.alias("mass")
        )
        max_weights = weights.groupBy("source").agg(
            F.max("weight").cast("double").alias("weight")
        )
        sources = stored(
            join_nulls_equal(sizes, max_weights, ["source"], "left")
            .withColumn("weight", F.greatest("weight", F.lit(0.0)))
            .withColumn("supply", F.col("source_size") * self.max_copies)
        )
        budget, total_weight = self._open_budget(sources)
        quota = (
            F.col("weight") * budget / total_weight if total_weight else F.col("supply")
        )
        target = (
            F.when(F.col("weight") > 0, F.least("supply", quota))
            .otherwise(0)
            .cast("double")
        )
        return (
            sources.withColumn("target", target)
            .withColumn("goal", F.round("target").cast("long"))
            .withColumn("whole_copies", F.expr("goal DIV greatest(source_size, 1)"))
            .withColumn("remainder", F.expr("goal - whole_copies * source_size"))
            .withColumn("chance_per_importance", F.try_divide("remainder", "mass"))
        )

    def _open_budget(self, sources: DataFrame) -> tuple[float, float]:
        """Return the remaining size budget and total weight of the sources below their cap."""
        is_capped, previous_count = F.lit(False), -1
        while True:
            capped_count, total_size, capped_size, weight = sources.agg(
                F.count_if(is_capped),
                F.sum("source_size"),
                F.sum(F.when(is_capped, F.col("supply"))),
                F.sum(F.when(~is_capped, F.col("weight"))),
            ).first()
            budget = self.share * (total_size or 0) - (capped_size or 0)
            if capped_count <= previous_count or not weight:
                return budget, weight or 0.0
            is_capped = F.col("weight") * budget / weight > F.col("supply")
            previous_count = capped_count


def _build_source_lookup(df: DataFrame) -> Lookup:
    return Lookup(df, ["source"], nulls_equal=True)


def _find_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the rank in each source at which the cumulative size is closest to ``remainder``.

    Each pass of the radix search buckets the sizes by one more digit of the rank, and keeps only
    the bucket in which the running total reaches the remainder.
    """
    preceding = (
        Window.partitionBy("source")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = ranked
    for shift in reversed(range(0, _RANK_BITS, _DIGIT_BITS)):
        boundary = _build_source_lookup(
            candidates.groupBy("source", "remainder", F.shiftright("rank", shift))
            .agg(
                F.sum("size").alias("step"),
                F.min("rank").alias("low"),
                F.max("rank").alias("high"),
            )
            .withColumn(
                "missing",
                F.col("remainder") - F.zeroifnull(F.sum("step").over(preceding)),
            )
            .filter("missing BETWEEN 1 AND step")
            .selectExpr("source", "missing AS remainder", "step", "low", "high")
        )
        if boundary.table.filter("low < high").isEmpty():
            break
        candidates = boundary.join(ranked.drop("remainder")).filter(
            "rank BETWEEN low AND high"
        )
    return boundary.table.selectExpr(
        "source", "if(2 * remainder >= step, low, low - 1) AS cutoff"
    )
