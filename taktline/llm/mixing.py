"""Mix sources to target weights using Poisson sampling.

A source's sampling rate is its target size divided by its actual size. Each of its documents is replicated a
Poisson-distributed number of times with that mean. Documents are sampled independently, so a source that holds most of
the corpus causes no skew. The weights are met in expectation: a source of n similarly sized documents has a relative
error of about 1 / sqrt(n * rate). Even at rate 1, 37% of the documents are dropped and 26% are duplicated.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.llm.tasks import settle
from taktline.operators.joins import lookup


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return ``n_docs``, ``n_chars``, ``target_weight`` and the sampling ``rate`` for each ``source``.

    Weights are fractions of the characters in a mix that is ``epochs`` times the size of the input. They are normalised
    to sum to 1 over the sources that have any text; sources missing from ``weights`` get 0. Without ``weights``, each
    source is weighted by its size raised to ``exponent``, which flattens the mix. Null is treated as its own source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    sizes = docs.groupBy("source").agg(
        F.expr("count(*) AS n_docs"), F.expr("sum(nvl(length(text), 0)) AS n_chars")
    )
    raw_weight = (
        F.pow("n_chars", F.lit(exponent))
        if weights is None
        else _source_weight(weights)
    )
    weighted = settle(
        sizes.withColumn(
            "wish", F.when(F.col("n_chars") > 0, raw_weight).otherwise(0.0)
        )
    )
    total_weight, total_chars = weighted.agg(F.sum("wish"), F.sum("n_chars")).first()
    weight = F.col("wish") / (total_weight or 1.0)
    rate = weight * (epochs * (total_chars or 0)) / F.greatest("n_chars", F.lit(1))
    return weighted.select(
        "source", "n_docs", "n_chars", weight.alias("target_weight"), rate.alias("rate")
    )


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    weight = F.when(F.lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(F.col("source").eqNullSafe(source), float(value))
    return weight.otherwise(0.0)


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest k with P(X <= k) > ``uniform``, where X is Poisson-distributed with the given ``mean``.

    Probabilities are tracked in log space because exp(-mean) underflows for a large mean. The sum stops ten standard
    deviations past the mean, where the remaining tail is negligible at double precision.
    """

    def make_state(log_prob: Column, cdf: Column, count: Column) -> Column:
        return F.struct(
            log_prob.alias("log_chance"), cdf.alias("total"), count.alias("count")
        )

    def update_state(acc: Column, k: Column) -> Column:
        log_prob = acc["log_chance"] + F.log(mean / k)
        next_state = make_state(log_prob, acc["total"] + F.exp(log_prob), k)
        return F.when(acc["total"] > uniform, acc).otherwise(next_state)

    steps = F.sequence(F.lit(1).cast("long"), F.ceil(mean + 10 * F.sqrt(mean) + 10))
    return F.aggregate(
        steps, make_state(-mean, F.exp(-mean), F.lit(0).cast("long")), update_state
    )["count"]


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Resample documents so that their sources match the weights from ``source_rates``, then shuffle them globally.

    Returns the columns of ``docs``. ``annotate`` adds ``target_weight``, ``rate``, ``copy`` (zero-based) and the sort
    key ``shuffle_key``, replacing any existing columns with those names. Each document's random draw is a hash of
    ``seed``, ``doc_id`` and ``text``, nulls included, so it is deterministic across retries and partitionings, and
    duplicate rows get the same draw. Empty texts add no weight but are sampled at their source's rate. The text is
    shuffled only once.
    """
    # Wrap the join key in a struct to make the join null-safe.
    source_key = F.struct("source").alias("_source")
    rates = source_rates(docs, weights, exponent, epochs).select(
        source_key, "target_weight", "rate"
    )
    draw = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    with_rates = lookup(
        docs.select(F.struct("*").alias("doc"), source_key, draw), rates, ["_source"]
    )
    with_counts = with_rates.withColumn(
        "count",
        poisson_quantile(F.shiftrightunsigned("draw", 11) / 2.0**53, F.col("rate")),
    )
    copies = with_counts.withColumn(
        "copy", F.expr("explode(if(count > 0, sequence(0, count - 1), NULL))")
    )
    annotated = copies.select(
        "doc",
        "target_weight",
        "rate",
        "copy",
        F.xxhash64("draw", "copy").alias("shuffle_key"),
    )
    shuffled = annotated.orderBy("shuffle_key")
    annotation_cols = annotated.columns[1:]
    if not annotate:
        return shuffled.select("doc.*")
    return shuffled.withColumn("doc", F.col("doc").dropFields(*annotation_cols)).select(
        "doc.*", *annotation_cols
    )
