"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Every document in a source has the same expected number of copies. A single random offset is added
to the running total of these values, and a document is emitted once for each integer its increment
crosses. Documents are sorted by size, so a source's sampled word count differs from its target by
less than its largest document. Running totals are computed in slices, so no source has to fit in a
single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    try_divide,
    xxhash64,
)

from playtally.functions.draws import DEFAULT_SEED, uniform
from playtally.llm.corpus import null_safe_key, select_rows_by_key, row_key
from playtally.operators.ordering import add_running_total, surrogate_keys
from playtally.operators.skew import lookup_join
from playtally.sources.scratch import materialize

MAX_COPIES = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Decimal addition is exact, so no integer is crossed twice or missed, regardless of partitioning.
_DECIMAL_TYPE = "decimal(28, 12)"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = surrogate_keys(sources, [asc_nulls_last("source")], "place")
    weight_index = ((col("place") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", get(lit(list(cycle)), weight_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A fraction ``share`` of the total word count is allocated across the sources in ``weights``
    (``source``, ``weight``). Each target is capped at ``max_copies`` times its source's size, and
    the excess is redistributed by weight. Returns one row per input row with ``doc_id``, ``size``
    in words, ``source_size``, the source's ``target``, the sampled word count ``taken``,
    ``copies``, ``source`` and ``row_key``.

    Null is treated as a regular source, and null text has no words. Sources with no words or no
    positive weight are not sampled; multiple weights for a source are summed. Duplicate rows count
    separately. Ties in size are broken by a hash, so the result depends only on the rows and seed.
    """
    doc_sizes = materialize(
        docs.select(
            row_key("text", "source"),
            "source",
            null_safe_key("source").alias("source_key"),
            coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    targets = materialize(
        _compute_source_targets(doc_sizes, weights, share, max_copies)
    )
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    with_expected = lookup_join(doc_sizes, targets, "source_key").withColumns(
        {
            "expected": least(sampling_rate, lit(max_copies)).cast(_DECIMAL_TYPE),
            "tiebreak": xxhash64(lit(seed), "row_key"),
        }
    )
    with_totals = add_running_total(
        with_expected, col("expected"), ["size", "tiebreak"], ["source_key"]
    )
    offset_total = col("running").cast(_DECIMAL_TYPE) + uniform(
        seed, "mix", "source_key"
    ).cast(_DECIMAL_TYPE)
    copies = (floor(offset_total) - floor(offset_total - col("expected"))).cast("long")
    return with_totals.withColumn("copies", copies).selectExpr(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
        "row_key",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the mixed corpus, with all columns and the copy counts computed by ``plan_mix``."""
    plan = plan_mix(docs, weights, share, max_copies, seed)
    return select_rows_by_key(
        docs, row_key("text", "source"), plan.filter("copies > 0")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by weighted water-filling.

    Every source gets the same level of words per unit of weight, up to its cap. Sources saturate in
    order of cap / weight. Assuming that exactly the preceding sources are saturated gives a lower
    bound on the level for each source, and the true level is the maximum of these bounds.
    """
    weights_by_source = weights.groupBy(null_safe_key("source").alias("source_key"))
    sources = materialize(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "source_key",
            "left",
        )
        .withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
        .withColumn("cap", max_copies * col("source_size"))
    )
    word_budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    active_sources = sources.filter("weight > 0").withColumn(
        "full_at", expr("cap / weight")
    )
    order_by = ["full_at", "source_key"]
    weight = col("weight").cast(_DECIMAL_TYPE)
    cumulative_caps = add_running_total(active_sources, col("cap"), order_by).select(
        *active_sources.columns, expr("running - cap AS caps_before")
    )
    remaining_weight = (col("total") - col("running") + weight).cast("double")
    lower_bound = try_divide(word_budget - col("caps_before"), remaining_weight)
    level = (
        add_running_total(cumulative_caps, weight, order_by)
        .agg(F.max(lower_bound))
        .first()[0]
        or 0.0
    )
    target = least(col("cap").cast("double"), level * col("weight"))
    return sources.select("source_key", "source_size", target.alias("target"))
