"""Score texts in bits per byte with a logistic context-mixing model.

Text is predicted one bit at a time. Each order keeps a pair of counters per context, made up of
the preceding bytes and the bit prefix of the current byte. The mixer computes a weighted sum of
the counters' log odds, with a gate selecting the weight set by context confidence. An adaptive
probability map (APM) refines the result. Both are trained by online gradient descent.

The model only sees a six-byte window, so the corpus is first aggregated into distinct windows and
their counts. These cover every byte and stay in a DataFrame, so their number is not limited.
Windows are hash-partitioned into regions by the three bytes before the target byte. Each region
therefore has the complete counts for its contexts of order three and above, and the number of
regions grows with the number of windows. Shorter contexts are few enough to store all possible
ones in a dense broadcast array. Contexts never share counters.

Counters are order-independent sums and are built in parallel. Online training uses leave-one-out
prediction, treating each occurrence as the last to arrive. It runs per region, and the resulting
weights are averaged. Scoring does not update the model, so a text's score does not depend on
previously scored texts.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from starboard.llm import batches
from starboard.llm.tasks import (
    annotate,
    cached_per_stage,
    flat_map_batches,
    temp_column_name,
)
from starboard.workspace import stage_as_parquet, num_partitions_for_rows

ORDERS = (0, 1, 2, 3, 4, 5)
BROADCAST_WINDOWS = 1 << 21

# A window packs the target byte lowest, with preceding bytes above. Neither sentinel is valid UTF-8.
_WINDOW_BYTES = max(ORDERS) + 1
_START, _END = 0xFE, 0xFF

_REGION_ORDER = 3
_SHORT_ORDERS = ORDERS[:_REGION_ORDER]
_LONG_ORDERS = ORDERS[_REGION_ORDER:]
_SHORT_CONTEXTS = sum(256**order for order in _SHORT_ORDERS)
_SHORT_GROUPS = 61

_WINDOWS_PER_REGION = 200_000
_WINDOWS_PER_STEP = 256
_WINDOWS_PER_PREDICTION = 2_048
_WINDOW_CACHE_SIZE = 2_000_000
_LEARNING_RATE = 0.03

# Costs are rounded to multiples of this many bits so that their sums are order-independent.
_COST_UNIT = 2.0**-20

# Windows use eight times the memory of their text, so they are extracted in small batches. Counts
# are pre-aggregated over a larger batch to reduce the number of rows Spark has to sum.
_SCORED_BYTES = 256 << 10
_SORTED_BYTES = 2 << 20
_COUNTED_BYTES = 24 << 20

# Counters are quantized to one byte: exact up to 32, then increasing in steps of 14%.
_EXACT_COUNT_LIMIT = 32
_COUNTS = np.concatenate(
    [
        np.arange(_EXACT_COUNT_LIMIT),
        _EXACT_COUNT_LIMIT * 1.14 ** np.arange(256 - _EXACT_COUNT_LIMIT),
    ]
)
_PSEUDO_COUNT = 0.2
_CONFIDENCE_STEPS = (1, 2, 3, 5, 9, 33, 257, 4_097)

_GATES = len(ORDERS) * len(_CONFIDENCE_STEPS) + 1
_MAP_STEPS, _MAX_LOG_ODDS = 25, 12
_MIXER_WEIGHTS = len(ORDERS) * _GATES
_PARAMETERS = _MIXER_WEIGHTS + 256 * _MAP_STEPS


def _extract_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a window for each byte and end-of-text marker, plus each text's window offsets."""
    data, offsets = batches.to_byte_buffer(pc.ascii_lower(texts))
    sentinels = np.array([_END, *[_START] * 7], np.uint8)
    stream = np.insert(
        data, np.repeat(offsets, len(sentinels)), np.tile(sentinels, len(offsets))
    )[1:]
    sizes = np.diff(offsets) + 1
    sliding_windows = np.ndarray(len(stream) - 7, ">u8", stream, strides=1).astype(
        np.uint64
    )
    windows = sliding_windows[batches.alternating_mask(sizes, len(sentinels) - 1)]
    windows &= np.uint64(256**_WINDOW_BYTES - 1)
    return windows, batches.sizes_to_offsets(sizes)


def _unpack_bits(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's eight target bits and their bit prefixes, marked with a leading 1."""
    marked_bytes = ((windows & np.uint64(255)).astype(np.int32) + 256)[:, None]
    shifts = np.arange(7, -1, -1, dtype=np.int32)
    return (marked_bytes >> shifts) & 1, marked_bytes >> (shifts + 1)


def _short_context_ids(windows: np.ndarray, order: int) -> np.ndarray:
    """Return the id of each window's ``order``-byte context, offset past all lower-order ids."""
    return (windows >> 8) % 256**order + 256**order // 255


def _encode_states(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Quantize the bit counts and pack them into pairs of one-byte counters."""
    bin_edges = (_COUNTS[1:] + _COUNTS[:-1]) / 2
    return np.searchsorted(bin_edges, ones) << 8 | np.searchsorted(bin_edges, zeros)


class _Counters:
    """Counters for all short contexts and for the long contexts in one region's training windows."""

    def __init__(
        self, short_states: np.ndarray, windows: np.ndarray, counts: np.ndarray
    ) -> None:
        self._short, self._long = short_states, {}
        for order in _LONG_ORDERS:
            suffixes = windows % np.uint64(256 ** (order + 1))
            sort_idx = np.argsort(suffixes)
            self._long[order] = suffixes[sort_idx], batches.sizes_to_offsets(
                counts[sort_idx]
            )

    def states(
        self, windows: np.ndarray, prefixes: np.ndarray, order: int
    ) -> np.ndarray:
        """Look up the counter state for each bit of windows in this region, or 0 if unseen."""
        if order in _SHORT_ORDERS:
            context_ids = _short_context_ids(windows, order).astype(np.intp)
            return self._short[context_ids[:, None], prefixes].astype(np.intp)
        # In sorted order, suffixes whose next bit is 0 directly precede those whose next bit is 1.
        suffixes, cum_counts = self._long[order]
        width = np.uint64(128) >> np.arange(8, dtype=np.uint64)
        start = windows[:, None] & (np.uint64(256 ** (order + 1)) - 2 * width)
        low, middle, high = (
            cum_counts[np.searchsorted(suffixes, start + n * width)] for n in range(3)
        )
        return _encode_states(middle - low, high - middle)


@functools.cache
def _state_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build log-odds and confidence lookup tables by state (high byte: ones, low byte: zeros)."""
    ones, zeros = _COUNTS[:, None], _COUNTS[None, :]
    log_odds = np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT)).astype(
        np.float32
    )
    confidence = np.searchsorted(_CONFIDENCE_STEPS, ones + zeros, "right").astype(
        np.uint8
    )
    return log_odds.ravel(), confidence.ravel()


class _Prediction(NamedTuple):
    """Per-bit log odds and the intermediate values of the forward pass."""

    bits: np.ndarray
    inputs: list[np.ndarray]
    gate: np.ndarray
    mixed: np.ndarray
    map_cell: np.ndarray
    refined: np.ndarray


def _predict(
    counters: _Counters,
    parameters: np.ndarray,
    windows: np.ndarray,
    counted: bool = False,
) -> _Prediction:
    """Predict each window's target bits, using leave-one-out counts if ``counted`` is set."""
    log_odds, confidence = _state_tables()
    bits, prefixes = _unpack_bits(windows)
    inputs, gate = [], np.zeros(bits.shape, np.uint8)
    for i, order in enumerate(ORDERS):
        state = counters.states(windows, prefixes, order)
        if counted:
            state -= ((state >> 8 * bits) & 255 <= _EXACT_COUNT_LIMIT) << 8 * bits
        inputs.append(log_odds.take(state))
        confidence_level = confidence.take(state)
        gate = np.where(
            confidence_level, confidence_level + i * len(_CONFIDENCE_STEPS), gate
        )

    gate = gate.astype(np.intp)
    weights = parameters[:_MIXER_WEIGHTS].reshape(len(ORDERS), _GATES)
    mixed = sum(
        order_weights.take(gate) * logits
        for order_weights, logits in zip(weights, inputs)
    )
    bucket = (
        np.rint(mixed.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)).astype(np.intp)
        + _MAX_LOG_ODDS
    )
    map_cell = _MIXER_WEIGHTS + prefixes * _MAP_STEPS + bucket
    return _Prediction(
        bits, inputs, gate, mixed, map_cell, mixed + parameters.take(map_cell)
    )


def _initial_parameters() -> np.ndarray:
    """Initialize the mixer to favor the longest observed context, and the APM to the identity."""
    highest_order = (np.arange(_GATES) - 1) // len(_CONFIDENCE_STEPS)
    order_gap = highest_order - np.arange(len(ORDERS))[:, None]
    parameters = np.zeros(_PARAMETERS, np.float32)
    parameters[:_MIXER_WEIGHTS] = np.where(
        order_gap >= 0, 0.6 * 0.4 ** np.abs(order_gap), 0
    ).ravel()
    return parameters


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _learn_online(
    counters: _Counters, windows: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Run one AdaGrad epoch. Return each ``parameter``'s ``value`` and how many bits used it."""
    parameters = _initial_parameters()
    grad_sq_sum = np.ones(_PARAMETERS)
    usage_counts = np.zeros(_PARAMETERS)
    shuffled_idx = np.argsort(batches.mix64(windows))
    for batch_idx in np.array_split(
        shuffled_idx, math.ceil(len(shuffled_idx) / _WINDOWS_PER_STEP)
    ):
        pred = _predict(counters, parameters, windows[batch_idx], counted=True)
        sample_weights = np.repeat(counts[batch_idx], 8).reshape(-1, 8)
        mixer_error = sample_weights * (pred.bits - _sigmoid(pred.mixed))
        map_error = sample_weights * (pred.bits - _sigmoid(pred.refined))
        param_idx = [pred.gate + i * _GATES for i in range(len(ORDERS))]
        param_idx = np.concatenate([*param_idx, pred.map_cell], axis=None)
        grad_terms = np.concatenate(
            [*(mixer_error * x for x in pred.inputs), map_error], axis=None
        )
        grad = np.bincount(param_idx, grad_terms, _PARAMETERS)
        grad_sq_sum += grad**2
        parameters += _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
        usage_counts += np.bincount(param_idx, minlength=_PARAMETERS)
    used = np.flatnonzero(usage_counts)
    return pa.table(
        {"parameter": used, "value": parameters[used], "uses": usage_counts[used]}
    )


def _count_windows(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    partial_counts = [
        np.unique(_extract_windows(texts)[0], return_counts=True)
        for texts in batches.text_batches(rows["text"], _SORTED_BYTES)
    ]
    windows, counts = map(np.concatenate, zip(*partial_counts))
    sort_idx = np.argsort(windows, kind="stable")
    windows = windows[sort_idx].view(np.int64)
    counts = counts[sort_idx]
    offsets = batches.find_run_offsets(windows)
    yield pa.record_batch(
        {
            "window": windows[offsets[:-1]],
            "count": batches.segment_sums(counts, offsets),
        }
    )


def _count_short_contexts(counts_df: DataFrame, distinct: int) -> np.ndarray:
    """Build the dense state table, indexed by short context and target-byte bit prefix."""
    window = col("window")
    context_bytes = shiftright(window, 8)
    contexts = [
        context_bytes % 256**order + 256**order // 255 for order in _SHORT_ORDERS
    ]
    next_byte_counts_df = (
        counts_df.select(explode(array(*contexts)).alias("context"), "window", "count")
        .groupBy("context", (window % 256).alias("byte"))
        .agg(F.sum("count").alias("count"))
        .withColumn("group", (col("context") % _SHORT_GROUPS).cast("int"))
    )

    def build_states(group: pa.Table) -> pa.Table:
        context_ids, inverse = np.unique(
            group["context"].to_numpy(), return_inverse=True
        )
        bits, prefixes = _unpack_bits(group["byte"].to_numpy().view(np.uint64))
        counts = np.zeros((2, len(context_ids), 256), np.int64)
        np.add.at(
            counts,
            (bits, inverse[:, None], prefixes),
            group["count"].to_numpy()[:, None],
        )
        states = _encode_states(*counts).astype("<u2")
        return pa.table(
            {"context": context_ids, "states": [row.tobytes() for row in states]}
        )

    num_partitions = min(
        num_partitions_for_rows(counts_df.sparkSession, distinct, _WINDOWS_PER_REGION),
        _SHORT_GROUPS,
    )
    groups = next_byte_counts_df.repartitionById(num_partitions, "group").groupBy(
        "group"
    )
    states = np.zeros((_SHORT_CONTEXTS, 256), np.uint16)
    for context, packed in groups.applyInArrow(
        build_states, "context long, states binary"
    ).collect():
        states[context] = np.frombuffer(packed, "<u2")
    return states


def _group_by_region(windows_df: DataFrame, rows: int) -> GroupedData:
    """Group windows into regions based only on the data, co-locating those sharing a long context."""
    num_regions = math.ceil(rows / _WINDOWS_PER_REGION) or 1
    region_key = shiftright("window", 8) % 256**_REGION_ORDER
    keyed_df = windows_df.withColumn(
        "region", pmod(xxhash64(region_key), lit(num_regions)).cast("int")
    )
    num_partitions = num_partitions_for_rows(windows_df.sparkSession, num_regions, 1)
    return keyed_df.repartitionById(num_partitions, "region").groupBy("region")


def _fit_mixer(counts_df: DataFrame, distinct: int, states: Broadcast) -> np.ndarray:
    """Train online in each region and return the usage-weighted average of the parameters."""

    def fit_region(region: pa.Table) -> pa.Table:
        windows = region["window"].to_numpy().view(np.uint64)
        counts = region["count"].to_numpy()
        return _learn_online(_Counters(states.value, windows, counts), windows, counts)

    averages_df = (
        _group_by_region(counts_df, distinct)
        .applyInArrow(fit_region, "parameter long, value float, uses double")
        .groupBy("parameter")
        .agg(F.sum(col("value") * col("uses")) / F.sum("uses"))
    )
    parameters = _initial_parameters()
    for param_idx, value in averages_df.collect():
        parameters[param_idx] = value
    return parameters


@cached_per_stage
def _window_cost_cache(frequent: Broadcast) -> batches.FloatCache:
    """Return the worker-local cache of window costs in bits (NaN if not in ``frequent``)."""

    def lookup_costs(windows: np.ndarray) -> np.ndarray:
        frequent_windows, costs = frequent.value
        if not len(frequent_windows):
            return np.full(len(windows), np.nan, np.float32)
        indices = np.searchsorted(frequent_windows, windows).clip(
            max=len(frequent_windows) - 1
        )
        return np.where(frequent_windows[indices] == windows, costs[indices], np.nan)

    return batches.FloatCache(lookup_costs, _WINDOW_CACHE_SIZE)


@dataclass(frozen=True)
class ContextMixingModel:
    """A fitted model: the ``count`` per ``window``, the short-context counter states, and a
    parameter vector of mixer weights followed by APM cells.

    The input is a text's UTF-8 bytes, with A-Z lowercased, followed by an end-of-text marker.
    """

    counts: DataFrame
    states: Broadcast
    parameters: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, text: str = "text") -> ContextMixingModel:
        """Fit on every byte of every text, regardless of partitioning. Nulls are treated as empty.

        A model fitted on an empty DataFrame scores eight bits per byte.
        """
        texts_df = documents.select(col(text).alias("text"))
        partial_df = flat_map_batches(
            texts_df, _count_windows, "window long, count long", _COUNTED_BYTES
        )
        counts_df = stage_as_parquet(
            partial_df.groupBy("window").agg(F.sum("count").alias("count")), "windows"
        )
        num_distinct = counts_df.count()
        short_states = _count_short_contexts(counts_df, num_distinct)
        states = documents.sparkSession.sparkContext.broadcast(short_states)
        return cls(counts_df, states, _fit_mixer(counts_df, num_distinct, states))

    def _costs(self, windows_df: DataFrame) -> DataFrame:
        """Compute each ``window``'s ``cost`` in bits within the region that holds its counters."""
        states, parameters = self.states, self.parameters

        def score_region(region: pa.Table) -> pa.Table:
            windows = region["window"].to_numpy().view(np.uint64)
            counts = region["count"].to_numpy()
            counters = _Counters(states.value, windows[counts > 0], counts[counts > 0])
            query_windows = np.sort(windows[counts == 0])
            batch_costs = []
            for batch in np.array_split(
                query_windows, 1 + len(query_windows) // _WINDOWS_PER_PREDICTION
            ):
                pred = _predict(counters, parameters, batch)
                error_log_odds = np.where(pred.bits, -pred.refined, pred.refined)
                batch_costs.append(
                    np.logaddexp(0, error_log_odds).sum(axis=1) / math.log(2)
                )
            costs = np.rint(np.concatenate(batch_costs) / _COST_UNIT) * _COST_UNIT
            return pa.table(
                {
                    "window": query_windows.view(np.int64),
                    "cost": costs.astype(np.float32),
                }
            )

        combined_df = self.counts.unionByName(
            windows_df.select("window", lit(0).alias("count"))
        )
        return _group_by_region(combined_df, combined_df.count()).applyInArrow(
            score_region, "window long, cost float"
        )

    def _frequent(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``limit`` sorted windows and their costs, using a power-of-two minimum count."""
        bit_length = length(F.bin("count"))
        min_bits, total_windows = 65, 0
        for bits, num_windows in sorted(
            self.counts.groupBy(bit_length).count().collect(), reverse=True
        ):
            if (total_windows := total_windows + num_windows) <= limit:
                min_bits = bits
        table = (
            self._costs(self.counts.filter(bit_length >= min_bits))
            .toArrow()
            .sort_by("window")
        )
        return table["window"].to_numpy().view(np.uint64), table["cost"].to_numpy()

    def transform(
        self,
        documents: DataFrame,
        text: str = "text",
        broadcast_windows: int = BROADCAST_WINDOWS,
        before_join: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Add ``score`` (the log10 probability of the full text) and ``bits_per_byte`` columns.

        The end marker counts as a byte, so null and empty texts are scored too. Identical texts get
        identical scores, and existing columns with either name are overwritten. Frequent windows
        use a broadcast lookup to avoid hot keys; the rest are joined, with the same result.

        That join stages and shuffles the rows. ``before_join`` runs after the texts are read, so it
        can drop the text column to avoid that I/O. It must preserve all other columns.
        """
        frequent = documents.sparkSession.sparkContext.broadcast(
            self._frequent(broadcast_windows)
        )
        row_id_col, size_col, frequent_cost_col, rare_windows_col, rare_cost_col = (
            temp_column_name() for _ in range(5)
        )

        def score_frequent_windows(texts: pa.Array) -> pa.StructArray:
            windows, offsets = _extract_windows(texts)
            costs = _window_cost_cache(frequent)(windows)
            missing = np.flatnonzero(np.isnan(costs))
            costs[missing] = 0
            rare_windows = batches.to_list_array(
                windows[missing].view(np.int64), np.searchsorted(missing, offsets)
            )
            fields = {
                size_col: np.diff(offsets),
                frequent_cost_col: batches.segment_sums(costs, offsets),
                rare_windows_col: rare_windows,
            }
            return batches.to_struct_array(**fields)

        schema = f"{size_col} long, {frequent_cost_col} double, {rare_windows_col} array<long>"
        partial_df = annotate(
            documents, text, score_frequent_windows, schema, _SCORED_BYTES
        )
        partial_df = before_join(partial_df) if before_join else partial_df
        partial_df = stage_as_parquet(
            partial_df.withColumn(row_id_col, monotonically_increasing_id()),
            "window-scores",
        )
        rare_df = partial_df.select(
            row_id_col, explode(rare_windows_col).alias("window")
        )
        costs_df = self._costs(
            stage_as_parquet(rare_df.select("window").distinct(), "rare-windows")
        )
        rare_costs_df = (
            rare_df.join(costs_df, "window")
            .groupBy(row_id_col)
            .agg(F.sum("cost").alias(rare_cost_col))
        )
        total_bits = col(frequent_cost_col) + zeroifnull(rare_cost_col)
        score_columns = {
            "score": -total_bits * math.log10(2),
            "bits_per_byte": total_bits / col(size_col),
        }
        scored_df = partial_df.join(rare_costs_df, row_id_col, "left").withColumns(
            score_columns
        )
        return scored_df.drop(
            row_id_col, size_col, frequent_cost_col, rare_windows_col, rare_cost_col
        )
