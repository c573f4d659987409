"""Document likelihood scoring with a context-mixing model and a unigram baseline.

Both models use the same tokenisation: split on ASCII whitespace, lowercase A to Z, and append one
end token. The baseline counts every word in the corpus. The most frequent words are sent to every
task and the rest are looked up with a join, so a frequent word is never a shuffle key. The byte
model handles its contexts the same way once there are too many to send.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.context_mixing import ByteModel, fit_byte_model, with_rare_odds
from cuadre.llm.frames import (
    free_memory,
    in_fold,
    filter_most_frequent,
    read_table,
    iter_text_chunks,
    sanitise_text,
)
from cuadre.llm.texts import Words, chunk_bounds, to_list_array, to_struct_array
from cuadre.operators.joins import lookup
from cuadre.sources.scratch import materialize

_SHORT_WORD_BYTES = 64
_SCORE_COLUMNS = (
    "n_tokens",
    "n_known",
    "base_score",
    "score",
    "n_bytes",
    "bits_per_byte",
)
_METRICS_SCHEMA = (
    "n_bytes bigint, bits double, words bigint, known bigint, log_counts double, "
    "rare array<struct<word: string, repeats: bigint>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """The byte model, the counts of all ``words``, and the ``frequent`` subset of those words.

    ``tokens`` and ``distinct_tokens`` include the end token, which occurs once in each of the
    ``texts``.
    """

    bytes: ByteModel
    words: DataFrame
    frequent: pa.Table
    texts: int
    tokens: int
    distinct_tokens: int


def fit_language_model(
    documents: DataFrame, *, table_bits: int = 22, frequent_words: int = 200_000
) -> LanguageModel:
    """Fit on the full ``text`` of every row, including duplicates. Null text is treated as empty.

    Both models keep every count, so they grow with the corpus. Each task receives at most
    ``18 * 2**table_bits`` bytes of the byte model and ``frequent_words`` words. The rest is
    joined, so neither limit affects the scores.
    """
    word_counts_df = materialize(
        documents.select(sanitise_text())
        .mapInArrow(_count_words, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    num_texts = documents.count()
    num_words, vocab_size = word_counts_df.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    short_words_df = word_counts_df.filter(F.octet_length("word") <= _SHORT_WORD_BYTES)
    frequent_counts = (
        filter_most_frequent(short_words_df, frequent_words).toArrow().combine_chunks()
    )
    byte_model = fit_byte_model(documents, table_bits)
    return LanguageModel(
        byte_model,
        word_counts_df,
        frequent_counts,
        num_texts,
        num_words + num_texts,
        vocab_size + (num_texts > 0),
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text``, of any length, with score columns, overwriting same-named columns.

    ``score`` is the context-mixing log10 probability of the tokens' ``n_bytes`` bytes, and
    ``bits_per_byte`` is its per-byte equivalent. ``base_score`` is the log10 probability of the
    ``n_tokens`` tokens under add-one smoothed word counts; ``n_known`` of them were seen in
    training. Null text is treated as empty (just the end token). Duplicate rows are all scored.

    A training text is scored with its own counts included, so it scores higher than unseen text,
    especially in a small corpus. Do not compare scores between training and unseen texts.
    """
    input_df = documents.select(F.struct("*").alias("row"), sanitise_text())
    input_df = with_rare_odds(
        input_df.select(_without_text("row"), "text"), model.bytes
    )
    # Materialize so that row IDs stay stable across task retries.
    metrics_df = materialize(
        input_df.select(
            "row", _measures(model.bytes.at_hand(), model.frequent).alias("of")
        )
        .select("row", "of.*")
        .withColumn("number", F.monotonically_increasing_id())
    )
    rare_words_df = metrics_df.select("number", F.inline("rare"))
    rare_metrics_df = (
        lookup(rare_words_df, model.words, ["word"], ["number"])
        .groupBy("number")
        .agg(
            F.sum("repeats").alias("rare_known"),
            F.sum(F.col("repeats") * F.log10(F.col("count") + 1)).alias(
                "rare_log_counts"
            ),
        )
    )
    joined_df = metrics_df.join(rare_metrics_df, "number", "left")
    bits = F.col("bits")
    num_tokens = F.col("words") + 1
    log_counts = (
        F.col("log_counts")
        + F.zeroifnull("rare_log_counts")
        + math.log10(model.texts + 1)
    )
    scores = (
        num_tokens,
        F.col("known") + F.zeroifnull("rare_known") + int(model.texts > 0),
        log_counts - num_tokens * math.log10(model.tokens + model.distinct_tokens + 1),
        -bits * math.log10(2),
        F.col("n_bytes"),
        bits / F.col("n_bytes"),
    )
    score_cols = [
        score.alias(name) for name, score in zip(_SCORE_COLUMNS, scores, strict=True)
    ]
    return joined_df.select("row.*", *score_cols).drop("text")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` with a model trained on six sevenths of them."""
    documents = read_table(spark, data_dir, "documents")
    documents = documents.select(
        "doc_id", "text", in_fold("doc_id", 7, 2).alias("held_out")
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id", "held_out", *_SCORE_COLUMNS[:2], train_tokens, *_SCORE_COLUMNS[2:]
    )


def _without_text(struct_col: str) -> Column:
    """Drop a struct's score fields and set its text to a constant, so the struct is never empty."""
    return (
        F.col(struct_col)
        .dropFields(*_SCORE_COLUMNS)
        .withField("text", F.lit(0))
        .alias(struct_col)
    )


def _split_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = _split_words(chunk["text"])
        yield pa.record_batch({"word": words.vocabulary, "count": words.totals()})


def _measures(model: ByteModel, frequent_counts: pa.Table) -> Column:
    """Apply :func:`_compute_text_metrics` to ``text`` and ``rare_odds`` in bounded chunks."""

    def apply_in_chunks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        free_memory()
        for texts, rare_odds in batches:
            chunks = (
                (texts[bounds], rare_odds[bounds]) for bounds in chunk_bounds(texts)
            )
            yield pa.concat_arrays(
                [
                    _compute_text_metrics(model, frequent_counts, *chunk)
                    for chunk in chunks
                ]
            )

    return F.arrow_udf(apply_in_chunks, _METRICS_SCHEMA)("text", "rare_odds")


def _compute_text_metrics(
    model: ByteModel,
    frequent_counts: pa.Table,
    texts: pa.Array,
    rare_odds: pa.ListArray,
) -> pa.StructArray:
    """Compute each text's code length and frequent-word totals, and list its remaining words."""
    n_bytes, bits = model.code_lengths(texts, rare_odds)
    words = _split_words(texts)
    lookup_indices = pc.index_in(words.vocabulary, frequent_counts["word"])
    counts = frequent_counts["count"].take(lookup_indices).fill_null(0).to_numpy()
    text_indices, word_indices, term_freqs = words.frequencies()
    is_rare = counts[word_indices] == 0
    rare_words = to_struct_array(
        word=words.vocabulary.take(word_indices[is_rare]), repeats=term_freqs[is_rare]
    )
    return to_struct_array(
        n_bytes=n_bytes,
        bits=bits,
        words=words.per_text,
        known=words.sum_per_text((counts > 0).astype(np.int64)),
        log_counts=words.sum_per_text(np.log10(counts + 1)),
        rare=to_list_array(
            rare_words, np.bincount(text_indices[is_rare], minlength=len(texts))
        ),
    )
