"""Mix sources to target weights by Poisson resampling, using only Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from starboard.llm.tasks import temp_column_name, salted_key
from starboard.operators.skew import HotKeys
from starboard.workspace import stage_as_parquet, get_shuffle_partitions

_COPIES_PER_RUN = 1_000

# The Poisson tail probability beyond nine standard deviations is below double precision.
_DEVIATIONS = 9
# Up to this mean, the probability of zero copies, exp(-mean), does not underflow.
_SMALL_MEAN = 500


@dataclass(frozen=True)
class Mixture:
    """Each source's target share of the mixed corpus, measured in bytes.

    ``weights`` maps sources to shares, which need not sum to 1. Unlisted sources get zero weight,
    and sources missing from the corpus are ignored. Without ``weights``, shares are proportional
    to source size raised to ``exponent``: 1 keeps the original proportions and 0 weights all
    sources equally. The expected output size is ``epochs`` times the corpus size.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = [self.epochs, *(self.weights or {}).values()]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError("Weights and epochs must be finite and not negative")

    def weight(self, source: Column, size: Column) -> Column:
        """Return a source's unnormalized weight."""
        if self.weights is None:
            return F.pow(size, self.exponent)
        weight = when(lit(False), 0.0)
        for name, value in self.weights.items():
            weight = weight.when(source.eqNullSafe(lit(name)), float(value))
        return weight.otherwise(0.0)


def repetition_rates(
    documents: DataFrame,
    mixture: Mixture = Mixture(),
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Compute ``count``, ``size``, ``target_share`` and ``rate`` per ``source``, including null.

    The rate is the expected number of copies of each document. A document's size is its byte
    length plus one for the end-of-document marker, so empty documents also count.
    """
    size = F.sum(coalesce(octet_length(text), lit(0)) + 1).alias("size")
    totals = documents.groupBy(col(source).alias("source")).agg(
        F.count("*").alias("count"), size
    )
    source_stats = stage_as_parquet(totals, "sources")
    weight = mixture.weight(col("source"), col("size"))
    total_weight, total_bytes = source_stats.agg(F.sum(weight), F.sum("size")).first()
    share = weight / (total_weight or 1.0)
    rate = share * (mixture.epochs * (total_bytes or 0)) / col("size")
    return source_stats.withColumns({"target_share": share, "rate": rate})


def poisson_quantile(mean: Column, uniform: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``uniform``.

    The sum starts at 0 for small means and in the far left tail for large ones, where the first
    probability comes from Stirling's series. It takes about as many steps as there are copies.
    """
    half_width = _DEVIATIONS * sqrt(mean)
    min_count = when(mean > _SMALL_MEAN, floor(mean - half_width)).otherwise(0)
    log_factorial = (
        min_count * log(min_count)
        - min_count
        + log(2 * math.pi * min_count) / 2
        + 1 / (12 * min_count)
    )
    initial_pmf = exp(
        when(min_count > 0, min_count * log(mean) - log_factorial).otherwise(0) - mean
    )

    def build_state(pmf: Column, cdf: Column, count: Column) -> Column:
        return struct(pmf.alias("chance"), cdf.alias("below"), count.alias("count"))

    def update_state(acc: Column, count: Column) -> Column:
        cdf = acc["below"] + acc["chance"]
        quantile = when(cdf <= uniform, count + 1).otherwise(acc["count"])
        return build_state(acc["chance"] * mean / (count + 1), cdf, quantile)

    counts = sequence(min_count, ceil(mean + half_width) + 2 * _DEVIATIONS)
    return aggregate(
        counts, build_state(initial_pmf, lit(0.0), min_count), update_state
    )["count"]


def mix_sources(
    documents: DataFrame,
    mixture: Mixture = Mixture(),
    id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Replicate each row by a Poisson count whose mean is its source's rate, then shuffle.

    Adds ``copy`` (zero-based) and ``shuffle_key``, overwriting columns with those names. The
    result is globally sorted by that key. Counts and order come from hashes of the seed, id and
    text, so reruns and task retries are deterministic. A null source is its own source, null text
    is treated as empty, duplicate rows get the same count, and empty input gives empty output.
    """
    key_col, rate_col, hash_col, copies_col, run_start_col = (
        temp_column_name() for _ in range(5)
    )
    rates = repetition_rates(documents, mixture, source, text)
    # Wrap the source in an array to make the join null-safe.
    hot_keys = HotKeys.among(
        rates.select(xxhash64(array("source")), "count"), [key_col]
    )
    rate_lookup = rates.select(
        array("source").alias(key_col), col("rate").alias(rate_col)
    )

    row_hash = xxhash64(lit(mixture.seed), salted_key(documents, id), text)
    rows = hot_keys.join(
        documents.withColumns({key_col: array(source), hash_col: row_hash}), rate_lookup
    )
    uniform = shiftrightunsigned(hash_col, 11) / 2.0**53
    rows = rows.withColumn(copies_col, poisson_quantile(col(rate_col), uniform))

    # Generate copies in bounded runs so a heavily upsampled document can be spread across tasks.
    run_starts = sequence(lit(0), col(copies_col) - 1, lit(_COPIES_PER_RUN))
    rows = rows.withColumn(
        run_start_col, explode(when(col(copies_col) > 0, run_starts))
    )
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    if not rates.filter(col("rate") > _COPIES_PER_RUN).isEmpty():
        rows = rows.repartition(num_partitions, hash_col, run_start_col)
    last_copy = least(col(run_start_col) + _COPIES_PER_RUN, col(copies_col)) - 1
    rows = rows.withColumn("copy", explode(sequence(run_start_col, last_copy)))

    # The keys are uniform, so equal-width range partitions give a global sort without sampling.
    rows = rows.withColumn("shuffle_key", xxhash64(hash_col, "copy"))
    partition_id = shiftright(
        (shiftright("shuffle_key", 32) + 2**31) * num_partitions, 32
    ).cast("int")
    mixed = rows.drop(key_col, rate_col, hash_col, copies_col, run_start_col)
    return mixed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
