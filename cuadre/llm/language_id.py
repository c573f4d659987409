"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its common n-grams. The filters share their hash functions and
are stored bit-sliced, with one bit per language in every slot, so ANDing an n-gram's three slots
gives the mask of all languages that contain it. The predicted language is the one that matches the
largest fraction of a text's n-grams, after correcting for the filter's false positive rate.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.llm.arrays import mix64, run_indices, concat_ranges, run_sums
from cuadre.llm.frames import (
    in_fold,
    per_text,
    read_table,
    iter_text_chunks,
    sanitise_text,
    with_struct_fields,
)
from cuadre.llm.texts import Words, to_struct_array
from cuadre.sources.scratch import literal_frame, materialize

UNDETERMINED = "und"

_WORD_CHARACTERS = r"\pL\pM"
_HASHES = 3
_LANE_BITS = 64
_WORD_BATCH_SIZE = 8192
# Words per scored segment. A segment is foreign if another language leads by at least the margin.
_SEGMENT_WORDS = 8
_FOREIGN_MARGIN = 0.15
_PREDICTION_SCHEMA = "lang_pred string, score double, lead double"


@dataclass(frozen=True)
class FilterRules:
    """Selection thresholds and filter size for n-grams of up to ``order`` characters.

    An n-gram must account for at least ``min_rate`` of the language's n-grams, which caps a filter
    at ``1 / min_rate`` entries. Its rate must also be at least ``min_ratio`` of its highest rate in
    any language, which excludes foreign quotations and boilerplate. The model uses ``slots`` bits
    per language. More than ``max_languages`` labels is treated as an input error.
    """

    order: int = 4
    min_rate: float = 2e-6
    min_ratio: float = 0.2
    slots: int = 1 << 21
    max_languages: int = 512


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted filters: ``languages`` by descending training size, each with a bit in ``slices``."""

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray
    order: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language, score and lead for each text in a chunk."""
        if not self.languages:
            zeros = np.zeros(len(texts))
            return to_struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=zeros, lead=zeros
            )
        words = Words.made_of(texts, _WORD_CHARACTERS)
        counts = [words.sum_per_text(row) for row in self._popcounts(words.vocabulary)]
        return to_struct_array(**self._verdicts(texts, self._scores(counts)))

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Like :meth:`predict`, but add the fraction of each text in clearly ``foreign`` segments.

        Two labels for the same language score similarly in every segment, so neither makes a
        segment foreign.
        """
        words = Words.made_of(texts, _WORD_CHARACTERS)
        segments_per_text = -(-words.per_text // _SEGMENT_WORDS)
        text_indices = run_indices(segments_per_text)
        remaining = (
            words.per_text[text_indices]
            - concat_ranges(0, segments_per_text) * _SEGMENT_WORDS
        )
        lengths = np.minimum(remaining, _SEGMENT_WORDS)
        popcounts = self._popcounts(words.vocabulary)
        segment_counts = [run_sums(row[words.entry], lengths) for row in popcounts]
        text_counts = [run_sums(row, segments_per_text) for row in segment_counts]
        segment_scores = self._scores(segment_counts)
        text_scores = self._scores(text_counts)
        predicted_scores = segment_scores[
            np.arange(len(text_indices)), text_scores.argmax(axis=1)[text_indices]
        ]
        is_foreign = segment_scores.max(axis=1) >= predicted_scores + _FOREIGN_MARGIN
        foreign_ratio = run_sums(
            segment_counts[0] * is_foreign, segments_per_text
        ) / np.maximum(text_counts[0], 1)
        return to_struct_array(
            **self._verdicts(texts, text_scores), foreign=foreign_ratio
        )

    def _scores(self, counts: list[np.ndarray]) -> np.ndarray:
        """Compute each language's n-gram hit rate, corrected for false positives."""
        hit_rates = np.stack(counts[1:], axis=1) / np.maximum(counts[0], 1)[:, None]
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)

    def _verdicts(self, texts: pa.Array, scores: np.ndarray) -> dict[str, pa.Array]:
        has_letter = pc.match_substring_regex(texts, r"\pL")
        top_language = pa.array(self.languages).take(scores.argmax(axis=1))
        *_, second_score, top_score = np.sort(
            np.pad(scores, ((0, 0), (1, 0))), axis=1
        ).T
        return {
            "lang_pred": pc.if_else(has_letter, top_language, UNDETERMINED),
            "score": pc.if_else(has_letter, top_score, 0.0),
            "lead": pc.if_else(has_letter, top_score - second_score, 0.0),
        }

    def _popcounts(self, words: pa.Array) -> np.ndarray:
        """Return one column per word: its n-gram count, then its hit count for each language."""
        counts = np.zeros((len(self.languages) + 1, len(words)), np.int32)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = slice(start, start + _WORD_BATCH_SIZE)
            for hashes, ngrams_per_word in _hash_ngrams(words[batch], self.order):
                slots = _slots(hashes >> 32, hashes & 0xFFFFFFFF, len(self.slices))
                masks = np.bitwise_and.reduce(
                    [self.slices.take(slot, axis=0) for slot in slots]
                )
                counts[0, batch] += ngrams_per_word
                for lang_index in range(len(self.languages)):
                    hits = _get_language_bit(masks, lang_index).astype(np.int32)
                    counts[lang_index + 1, batch] += run_sums(hits, ngrams_per_word)
        return counts


def fit_language_filters(
    documents: DataFrame, rules: FilterRules = FilterRules()
) -> LanguageFilters:
    """Fit filters on the full ``text`` of every row with a ``lang``, including duplicate rows."""
    counts_df = materialize(
        documents.filter(F.col("lang").isNotNull())
        .select("lang", sanitise_text())
        .mapInArrow(
            partial(_count_ngrams, rules.order),
            "lang string, gram bigint, count bigint",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    totals = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
    totals = totals.orderBy(F.desc("total"), "lang").take(rules.max_languages + 1)
    if len(totals) > rules.max_languages:
        raise ValueError(f"lang has more than {rules.max_languages} values")
    indexed_totals = [(lang_index, *row) for lang_index, row in enumerate(totals)]
    languages_df = literal_frame(
        counts_df.sparkSession, indexed_totals, "number int, lang string, total long"
    )

    # Each window partition has at most one row per language.
    rate = F.col("rate")
    top_rate = F.max("rate").over(Window.partitionBy("gram"))
    common_ngrams_df = (
        counts_df.join(F.broadcast(languages_df), "lang")
        .withColumn("rate", F.col("count") / F.col("total"))
        .filter(rate >= rules.min_rate)
        .withColumn("top_rate", top_rate)
        .filter(rate >= rules.min_ratio * F.col("top_rate"))
    )
    slices = _build_bit_slices(common_ngrams_df, len(totals), rules.slots)
    fill_ratios = np.array(
        [
            _get_language_bit(slices, lang_index).mean()
            for lang_index in range(len(totals))
        ]
    )
    return LanguageFilters(
        [row.lang for row in totals], slices, fill_ratios**_HASHES, rules.order
    )


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``lead``, using only the full ``text``.

    The score, from 0 to 1, is the fraction of the text's n-grams that are common in the predicted
    language, and the lead is its margin over the runner-up. Ties go to the language with more
    training text. Null texts and texts without letters get ``und`` with score 0, as do all texts
    if the filters are empty. All rows are preserved, and empty input gives empty output.
    """
    return with_struct_fields(documents, per_text(filters.predict, _PREDICTION_SCHEMA))


def validate_languages(
    documents: DataFrame,
    filters: LanguageFilters,
    *,
    min_score: float = 0.5,
    max_foreign: float = 0.35,
) -> DataFrame:
    """Return each ``row`` as a struct, with a ``reason`` if it is not in a single known language.

    The reason is ``no_letters`` (including null or empty text), ``unknown_language`` if the score
    is below ``min_score``, ``mixed_languages`` if more than ``max_foreign`` of the text is clearly
    in another language, and null otherwise. Empty filters can only report ``no_letters``.
    """
    row = F.struct("*").alias("row")
    if not filters.languages:
        logging.getLogger("cuadre").warning(
            "no language was learned, so none is checked"
        )
        reason = F.when(~sanitise_text().rlike(r"\p{L}"), "no_letters")
        return documents.select(row, reason.alias("reason"))
    prediction = per_text(filters.judge, f"{_PREDICTION_SCHEMA}, foreign double").alias(
        "found"
    )
    reason = (
        F.when(F.col("found.lang_pred") == UNDETERMINED, "no_letters")
        .when(F.col("found.score") < min_score, "unknown_language")
        .when(F.col("found.foreign") > max_foreign, "mixed_languages")
    )
    return documents.select(row, prediction).select("row", reason.alias("reason"))


def filter_identified_documents(
    documents: DataFrame, filters: LanguageFilters, **thresholds: float
) -> DataFrame:
    """Drop rows that fail :func:`validate_languages`, leaving the rest unchanged."""
    return (
        validate_languages(documents, filters, **thresholds)
        .filter(F.isnull("reason"))
        .select("row.*")
    )


def fit_on_training_fold(documents: DataFrame) -> LanguageFilters:
    """Fit filters on the three quarters of the documents that are not held out."""
    return fit_language_filters(documents.filter(~_is_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all ``documents``, holding out a quarter of them from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(documents, fit_on_training_fold(documents))
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def _is_held_out() -> Column:
    return in_fold("doc_id", 4, 2)


def _slots(
    start: Column | np.ndarray, step: Column | np.ndarray, num_slots: int
) -> list:
    """Compute Bloom filter slots by double hashing on the two halves of each n-gram's hash."""
    return [(start + i * step) % num_slots for i in range(_HASHES)]


def _get_language_bit(masks: np.ndarray, lang_index: int) -> np.ndarray:
    return masks[:, lang_index // 8] >> lang_index % 8 & 1


def _build_bit_slices(
    common_ngrams_df: DataFrame, num_languages: int, num_slots: int
) -> np.ndarray:
    """Build a row of bytes per slot. Bits are set in Spark and collected 64 languages at a time."""
    ngram_hash = F.col("gram")
    lang_index = F.col("number")
    slot = F.explode(
        F.array(
            _slots(
                F.shiftright(ngram_hash, 32),
                ngram_hash.bitwiseAND(0xFFFFFFFF),
                num_slots,
            )
        )
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), lang_index % _LANE_BITS)
    lanes = np.zeros((num_slots, -(-num_languages // _LANE_BITS)), "<i8")
    for lane in range(lanes.shape[1]):
        lane_df = common_ngrams_df.filter(
            F.floor(lang_index / _LANE_BITS) == lane
        ).withColumn("slot", slot)
        masks = lane_df.groupBy("slot").agg(F.bit_or(bit).alias("mask")).toArrow()
        lanes[masks["slot"].to_numpy(), lane] = masks["mask"].to_numpy()
    return lanes.view(np.uint8)[:, : -(-num_languages // 8)].copy()


def _hash_ngrams(
    words: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the 63-bit n-gram hashes and the n-gram count per word, for each n-gram length.

    Words are padded with a space on each side, but a space alone does not count as an n-gram.
    """
    padded = "".join(f" {word} " for word in words.to_pylist())
    code_points = np.frombuffer((padded + " " * order).encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(words).to_numpy() + 2
    remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(padded))
    hashes = np.zeros(len(padded), np.uint64)
    for n in range(1, order + 1):
        hashes = mix64(hashes + code_points[n - 1 :][: len(padded)])
        is_ngram = remaining >= n if n > 1 else code_points[: len(padded)] != ord(" ")
        ngrams_per_word = np.maximum(lengths - n + 1, 0) if n > 1 else lengths - 2
        yield (hashes[is_ngram] >> 1).view(np.int64), ngrams_per_word


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        for lang in pc.unique(chunk["lang"]):
            texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
            words = Words.made_of(texts, _WORD_CHARACTERS)
            word_counts = words.totals()
            for hashes, ngrams_per_word in _hash_ngrams(words.vocabulary, order):
                ngrams = pa.table(
                    {"gram": hashes, "count": np.repeat(word_counts, ngrams_per_word)}
                )
                totals = ngrams.group_by("gram", use_threads=False).aggregate(
                    [("count", "sum")]
                )
                columns = [
                    pa.repeat(lang, len(totals)),
                    totals["gram"],
                    totals["count_sum"],
                ]
                yield from pa.table(
                    columns, names=["lang", "gram", "count"]
                ).to_batches()
