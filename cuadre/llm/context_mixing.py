"""A byte-level model using logistic context mixing, as in the PAQ compressors (Mahoney, 2005).

Each bit has six predictions, from hashed counts conditioned on the earlier bits of its byte and the
previous 0 to 5 bytes. A mixer computes a weighted sum of the six log-odds, with weights gated by
the longest observed context and its frequency. An adaptive probability map refines the sum. Both
the mixer and the map are trained online from the prediction error.

A prediction depends only on a six-byte *window*, so training starts from exact window counts over
the corpus, computed in Spark. Frequent windows are scored once for all texts, and the rest once per
chunk. A second mixer then combines the prediction with the text's own history, and keeps adapting
while the text is encoded (:mod:`cuadre.llm.text_history`).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.arrays import mix64, run_indices, runs
from cuadre.llm.context_counts import (
    ORDERS,
    ContextTable,
    CountLookup,
    count_grams,
    filter_frequent_contexts,
    extract_grams,
    longest_grams,
    build_context_table,
    map_with_gram_counts,
)
from cuadre.llm.frames import (
    free_memory,
    filter_most_frequent,
    iter_text_chunks,
    sanitise_text,
)
from cuadre.llm.text_history import (
    LOG_ODDS_UNIT,
    TextWindows,
    compute_adaptive_bits,
    byte_costs,
)
from cuadre.llm.texts import ROW_BITS, as_binary, utf8_bytes
from cuadre.operators.joins import lookup
from cuadre.sources.scratch import materialize

_PREDICTORS = ORDERS
_COUNT_LEVELS = 8
_GATES = (_PREDICTORS + 1) * _COUNT_LEVELS
_PSEUDOCOUNT = np.float32(0.2)
_INITIAL_WEIGHT = 0.25
_MAX_LOG_ODDS = 16
_KNOTS = _MAX_LOG_ODDS + 2
_MIXER_SIZE = _PREDICTORS * _GATES
_NUM_PARAMETERS = _MIXER_SIZE + 256 * _KNOTS
_LEARNING_RATE = 0.05
_WINDOWS_PER_STEP = 256
_WINDOW_BATCH_SIZE = 2048
_KEY_BATCH_SIZE = 1 << 20
_WINDOWS_PER_SHARD = 1 << 19
# Binary record layout used to join a window's log-odds back to the texts that contain it.
_WINDOW_ODDS_DTYPE = np.dtype([("window", "<i8"), ("odds", "<i2", 8)])


@dataclass(frozen=True)
class ByteModel:
    """Next-byte ``counts`` by context, and the ``parameters`` used to mix their predictions.

    If the counts are too large to send to every task, ``counts`` holds only the frequent contexts
    and ``stored_counts`` holds all of them. In that case, prepare texts with :func:`with_rare_odds`
    and score them with the task-local model from :meth:`at_hand`. ``priced`` caches precomputed
    log-odds for the most frequent windows, sorted by window; it affects speed but not results.
    """

    counts: ContextTable
    parameters: np.ndarray
    stored_counts: DataFrame | None = None
    priced: np.ndarray = field(default_factory=partial(np.empty, 0, _WINDOW_ODDS_DTYPE))

    def code_lengths(
        self, texts: pa.Array, rare_odds: pa.ListArray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the size in bytes and the code length in bits of each text in a chunk."""
        chunk = TextWindows(texts)
        windows, _ = runs(
            np.sort(np.concatenate([batch for batch, _ in chunk.counted()]))
        )
        odds = self.window_odds(windows)
        if rare_odds is not None:
            scored = utf8_bytes(rare_odds.flatten())[0].view(_WINDOW_ODDS_DTYPE)
            odds[np.searchsorted(windows, scored["window"])] = scored["odds"]
        return chunk.lengths, compute_adaptive_bits(chunk, windows, odds)

    def window_odds(self, windows: np.ndarray) -> np.ndarray:
        """Return the corpus-level log-odds of the eight bits of each window's last byte."""
        if self.stored_counts is not None:
            raise ValueError(
                "this model keeps its rare contexts in Spark; use score_documents"
            )
        signed = windows.view(np.int64)
        cache_keys = np.append(self.priced["window"], -1)
        indices = np.searchsorted(cache_keys[:-1], signed)
        odds = np.empty((len(windows), 8), np.int16)
        is_cached = cache_keys[indices] == signed
        odds[is_cached] = self.priced.take(indices[is_cached])["odds"]
        odds[~is_cached] = _predict_odds(
            self.parameters, self.counts.bit_counts, windows[~is_cached]
        )
        return odds

    def window_costs(self, windows: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each little-endian window."""
        return byte_costs(self.window_odds(windows))

    def at_hand(self) -> "ByteModel":
        """Return a copy without ``stored_counts`` that can be sent to every task."""
        return replace(self, stored_counts=None)


def fit_byte_model(documents: DataFrame, table_bits: int) -> ByteModel:
    """Train a model on every byte of the ``text`` column, with exact counts for each context.

    Each task receives at most ``2**table_bits`` counts (12 bytes each) and the log-odds of a
    quarter as many windows (24 bytes each). The remaining counts are fetched with a join.
    """
    windows = materialize(
        documents.select(sanitise_text())
        .mapInArrow(_count_windows, "window bigint, count bigint")
        .groupBy("window")
        .agg(F.sum("count").alias("count"))
    )
    grams = count_grams(windows)
    fits_in_table = grams.count() <= 1 << table_bits
    counts = build_context_table(
        (
            grams if fits_in_table else filter_frequent_contexts(grams, 1 << table_bits)
        ).toArrow()
    )

    def train(shard: pa.Table) -> pa.Table:
        return _train_shard(shard, counts.bit_counts)

    # Train each shard independently, then average the parameters weighted by usage count.
    shards = _assign_shards(windows)
    schema = "place bigint, value float, use double"
    if fits_in_table:
        shard_parameters = shards.groupBy("lot").applyInArrow(train, schema)
    else:
        shard_parameters = map_with_gram_counts(
            shards, grams, counts, _train_shard, schema
        )
    weighted_mean = F.sum(F.col("value") * F.col("use")) / F.sum("use")
    averaged = (
        shard_parameters.groupBy("place").agg(weighted_mean.alias("value")).toArrow()
    )
    parameters = initial_parameters()
    parameters[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
    cached_odds = _score_windows(
        filter_most_frequent(windows, (1 << table_bits) // 4), counts, parameters
    )
    return ByteModel(counts, parameters, None if fits_in_table else grams, cached_odds)


def with_rare_odds(texts: DataFrame, model: ByteModel) -> DataFrame:
    """Add ``rare_odds``: the log-odds of windows in ``text`` not covered by the task-local counts.

    Windows are deduplicated within each text, and each distinct window is scored once overall.
    """
    if model.stored_counts is None:
        return texts.withColumn("rare_odds", F.array().cast("array<binary>"))
    # Materialise the row ids so they stay stable across task retries.
    texts_with_ids = materialize(
        texts.withColumn("number", F.monotonically_increasing_id())
    )
    find_rare = partial(_find_rare_windows, model.counts)
    rare_windows = materialize(
        texts_with_ids.select("number", "text").mapInArrow(
            find_rare, "number bigint, window bigint"
        )
    )
    shards = _assign_shards(materialize(rare_windows.select("window").distinct()))
    score = partial(_score_shard, model.parameters)
    schema = "window bigint, priced binary"
    scored = materialize(
        map_with_gram_counts(shards, model.stored_counts, model.counts, score, schema)
    )
    grouped_by_text = lookup(rare_windows, scored, ["window"], ["number"]).groupBy(
        "number"
    )
    odds_by_text = grouped_by_text.agg(F.collect_list("priced").alias("rare_odds"))
    return texts_with_ids.join(odds_by_text.hint("merge"), "number", "left").drop(
        "number"
    )


class _WindowBits:
    """The bits of each window's last byte, ordered by bit position and then by window.

    ``value`` holds each bit, and ``node`` holds the earlier bits of its byte prefixed with a 1.
    """

    def __init__(self, windows: np.ndarray) -> None:
        byte = (windows >> 8 * (_PREDICTORS - 1)).view(np.int64) | 256
        shifts = np.arange(7, -1, -1)[:, None]
        nodes = byte >> shifts + 1
        self.value = (byte >> shifts & 1).astype(np.float32).ravel()
        self.node = nodes.ravel()
        self.grams = extract_grams(windows)

    def seen(self, look_up: CountLookup) -> tuple[np.ndarray, np.ndarray]:
        """Return the counts of each bit and of its complement in each predictor's context."""
        grams, run_lengths = runs(self.grams.ravel())
        counts = np.repeat(look_up(grams), run_lengths, axis=2).reshape(
            2, 8, _PREDICTORS, -1
        )
        matches, mismatches = counts.swapaxes(1, 2).reshape(2, _PREDICTORS, -1)
        return matches, mismatches


class _Prediction:
    """Log-odds that each bit is 1, from the mixer (``mixed``) and probability map (``refined``)."""

    def __init__(
        self,
        parameters: np.ndarray,
        bits: _WindowBits,
        matches: np.ndarray,
        mismatches: np.ndarray,
    ) -> None:
        self.inputs = np.log((matches + _PSEUDOCOUNT) / (mismatches + _PSEUDOCOUNT))
        self.inputs *= 2 * bits.value - 1
        totals = matches + mismatches
        context_count = totals[0]
        depth = np.zeros(len(bits.node), np.uint8)
        for total in totals:
            is_observed = total > 0
            depth += is_observed
            context_count = np.where(is_observed, total, context_count)
        count_level = np.minimum(
            np.log(np.maximum(context_count, 1)) + 0.5, _COUNT_LEVELS - 1
        )
        self.gate = depth * _COUNT_LEVELS + count_level.astype(np.intp)
        weights = (
            parameters[:_MIXER_SIZE]
            .reshape(_PREDICTORS, _GATES)
            .take(self.gate, axis=1)
        )
        self.mixed = np.clip(
            (weights * self.inputs).sum(axis=0), -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )

        position = (self.mixed + _MAX_LOG_ODDS) / 2
        self.upper_share = position - np.floor(position)
        self.knot = _MIXER_SIZE + bits.node * _KNOTS + position.astype(np.intp)
        lower = parameters[self.knot]
        upper = parameters[self.knot + 1]
        self.refined = self.mixed + lower + self.upper_share * (upper - lower)

    def gradients(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parameter indices used by each bit and the gradients of its code length."""
        mixer_error = 1 / (1 + np.exp(-self.mixed)) - targets
        map_error = 1 / (1 + np.exp(-self.refined)) - targets
        weight_indices = np.arange(0, _MIXER_SIZE, _GATES)[:, None] + self.gate
        map_gradients = [
            map_error * (1 - self.upper_share),
            map_error * self.upper_share,
        ]
        indices = np.vstack([weight_indices, self.knot, self.knot + 1])
        return indices, np.vstack([mixer_error * self.inputs, *map_gradients])


def initial_parameters() -> np.ndarray:
    """Return the initial parameters: equal mixer weights and an identity probability map."""
    parameters = np.zeros(_NUM_PARAMETERS, np.float32)
    parameters[:_MIXER_SIZE] = _INITIAL_WEIGHT
    return parameters


def _assign_shards(windows: DataFrame) -> DataFrame:
    """Add a shard id (``lot``) based only on the windows, so any cluster trains the same model."""
    num_shards = windows.count() // _WINDOWS_PER_SHARD + 1
    return windows.withColumn("lot", F.pmod(F.xxhash64("window"), F.lit(num_shards)))


def _predict_odds(
    parameters: np.ndarray, look_up: CountLookup, windows: np.ndarray
) -> np.ndarray:
    odds = np.empty((len(windows), 8), np.int16)
    int16_max = np.iinfo(np.int16).max
    for bits, odds_slice in zip(
        map(_WindowBits, _iter_slices(windows)), _iter_slices(odds)
    ):
        target_odds = _Prediction(parameters, bits, *bits.seen(look_up)).refined * (
            2 * bits.value - 1
        )
        odds_slice[:] = (
            np.rint(target_odds / LOG_ODDS_UNIT)
            .clip(-int16_max, int16_max)
            .reshape(8, -1)
            .T
        )
    return odds


def _score_shard(
    parameters: np.ndarray, lot: pa.Table, look_up: CountLookup
) -> pa.Table:
    windows = np.sort(lot["window"].to_numpy())
    scored = np.empty(len(lot), _WINDOW_ODDS_DTYPE)
    scored["window"], scored["odds"] = windows, _predict_odds(
        parameters, look_up, windows
    )
    return pa.table({"window": windows, "priced": as_binary(scored)})


def _score_windows(
    windows: DataFrame, counts: ContextTable, parameters: np.ndarray
) -> np.ndarray:
    """Score a bounded set of windows using ``counts`` and collect the log-odds in window order."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_shard(
                parameters, pa.table(batch), counts.bit_counts
            ).to_batches()

    scored_df = windows.select("window").mapInArrow(
        score_batches, "window bigint, priced binary"
    )
    scored = utf8_bytes(
        scored_df.select("priced").toArrow()["priced"].combine_chunks()
    )[0].view(_WINDOW_ODDS_DTYPE)
    return scored.take(np.argsort(scored["window"]))


def _find_rare_windows(
    at_hand: ContextTable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        for rows, lengths, windows in TextWindows(chunk["text"]).slices(
            _KEY_BATCH_SIZE
        ):
            keys, _ = runs(
                np.sort((windows << ROW_BITS | run_indices(lengths)).view(np.uint64))
            )
            unique_windows, text_counts = runs(keys >> ROW_BITS)
            keys = keys[
                np.repeat(
                    ~at_hand.has_contexts(longest_grams(unique_windows)), text_counts
                )
            ]
            row_ids = chunk["number"][rows].take(keys.astype(np.uint16))
            yield pa.record_batch(
                {"number": row_ids, "window": (keys >> ROW_BITS).view(np.int64)}
            )


def _iter_slices(
    values: np.ndarray, size: int = _WINDOW_BATCH_SIZE
) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _iter_weighted_bits(
    lot: pa.Table, batch_size: int
) -> Iterator[tuple[_WindowBits, np.ndarray]]:
    """Yield the bits of ``batch_size`` windows at a time, with their occurrence counts.

    Windows are shuffled deterministically, since online learning needs a randomised order.
    """
    free_memory()
    windows = lot["window"].to_numpy().view(np.uint64)
    counts = lot["count"].to_numpy()
    for rows in _iter_slices(np.argsort(mix64(windows)), batch_size):
        yield _WindowBits(windows[rows]), np.tile(counts[rows].astype(np.float32), 8)


def _count_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        for windows, counts in TextWindows(chunk["text"]).counted():
            yield pa.record_batch({"window": windows, "count": counts})


def _train_shard(lot: pa.Table, look_up: CountLookup) -> pa.Table:
    """Train the parameters on one shard with AdaGrad.

    Each bit is predicted from leave-one-out counts. Otherwise the longest context would always
    appear correct, and the mixer would overweight it on unseen text.
    """
    parameters = initial_parameters()
    usage = np.zeros(_NUM_PARAMETERS)
    sum_squares = np.ones(_NUM_PARAMETERS)
    for bits, count in _iter_weighted_bits(lot, _WINDOWS_PER_STEP):
        matches, mismatches = bits.seen(look_up)
        prediction = _Prediction(parameters, bits, matches - 1, mismatches)
        indices, bit_gradients = prediction.gradients(bits.value)
        gradient = np.bincount(
            indices.ravel(), (bit_gradients * count).ravel(), _NUM_PARAMETERS
        )
        usage += np.bincount(
            indices.ravel(), np.tile(count, len(indices)), _NUM_PARAMETERS
        )
        sum_squares += gradient**2
        parameters -= _LEARNING_RATE * gradient / np.sqrt(sum_squares)
    used = np.flatnonzero(usage)
    return pa.table({"place": used, "value": parameters[used], "use": usage[used]})
