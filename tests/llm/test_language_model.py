"""Test the baseline against its SQL, and that context mixing is normalised and generalises."""

import math
import random
import zlib
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from cuadre.llm import context_mixing, text_history
from cuadre.llm.language_model import (
    document_likelihoods,
    fit_language_model,
    score_documents,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.llm.plain_mixer import ReferenceMixer
from tests.support import rows_of, settings

BASELINE_SQL = files("cuadre.llm").joinpath("unigram_baseline.sql").read_text("utf-8")


def assert_baseline_matches_sql(spark, folder) -> None:
    table = spark.read.parquet(f"{folder}/documents.parquet").toArrow()
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in table["doc_id"].to_pylist()
    ]
    with duckdb.connect() as conn:
        conn.register("documents", table)
        conn.register(
            "folds", pa.table({"doc_id": table["doc_id"], "held_out": held_out})
        )
        expected = sorted(conn.sql(BASELINE_SQL).fetchall())
    actual = rows_of(document_likelihoods(spark, str(folder)))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(-math.inf < row[6] < 0 for row in actual)


@pytest.fixture(scope="module")
def sample(spark, sample_folder):
    return spark.read.parquet(f"{sample_folder}/documents.parquet")


@pytest.fixture(scope="module")
def model(sample):
    return fit_language_model(sample.filter("doc_id >= 100"), frequent_words=500)


@pytest.fixture(scope="module")
def unseen(sample) -> list[str]:
    held_out_df = sample.filter("doc_id < 100").select("text")
    train_df = sample.filter("doc_id >= 100").select("text")
    return [text for (text,) in rows_of(held_out_df.subtract(train_df))]


@pytest.fixture(scope="module")
def plain(sample, model) -> ReferenceMixer:
    texts = [text for (text,) in rows_of(sample.filter("doc_id >= 100"), "text")]
    return ReferenceMixer(texts, model.bytes.parameters)


def test_baseline_matches_sql(spark, sample_folder):
    assert_baseline_matches_sql(spark, sample_folder)


def test_baseline_matches_sql_on_edge_case_texts(spark, tmp_path):
    documents(spark, enumerate(EDGE_CASE_TEXTS * 2)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_baseline_matches_sql(spark, tmp_path)


def test_joined_and_broadcast_words_give_same_scores(sample, model):
    large_vocab_model = fit_language_model(
        sample.filter("doc_id >= 100"), table_bits=10
    )
    assert len(model.frequent) <= 500 < len(large_vocab_model.frequent)
    columns = "doc_id", "n_tokens", "n_known", "base_score"
    joined, broadcast = (
        rows_of(score_documents(sample, lm), *columns)
        for lm in (model, large_vocab_model)
    )
    assert np.allclose(joined, broadcast, rtol=1e-12)


@pytest.mark.parametrize("table_bits", [6, 16])
def test_joined_and_broadcast_contexts_give_same_scores(
    spark, sample, model, table_bits
):
    small_model = fit_language_model(
        sample.filter("doc_id >= 100"), table_bits=table_bits
    )
    edge_case_df = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, "a line again\n" * 90], start=-100)
    )
    texts_df = sample.select("doc_id", "text").unionByName(
        edge_case_df.select("doc_id", "text")
    )
    columns = "doc_id", "n_bytes", "score", "bits_per_byte"
    joined, broadcast = (
        rows_of(score_documents(texts_df, lm), *columns) for lm in (small_model, model)
    )
    assert np.allclose(joined, broadcast, rtol=1e-9)
    assert len(small_model.bytes.counts) <= 2**table_bits < len(model.bytes.counts)
    assert len(small_model.bytes.priced) <= 2**table_bits / 4
    assert score_documents(documents(spark, []), small_model).isEmpty()
    with pytest.raises(ValueError, match="rare contexts"):
        small_model.bytes.code_lengths(pa.array(["two words"]))


def test_precomputed_window_odds_match_recomputed_odds(model, unseen):
    precomputed = model.bytes.priced
    texts = pa.array(unseen)
    uncached_model = context_mixing.ByteModel(
        model.bytes.counts, model.bytes.parameters
    )
    assert len(precomputed) > 0
    assert np.array_equal(
        precomputed["odds"], uncached_model.window_odds(precomputed["window"].copy())
    )
    np.testing.assert_equal(
        model.bytes.code_lengths(texts), uncached_model.code_lengths(texts)
    )


def test_unseen_contexts_do_not_use_counts_of_other_contexts(model):
    # UTF-8 has no byte 255, so only the last three bytes of these contexts can be known.
    windows = [bytes([first_byte]) + b"\xffthe " for first_byte in range(256)]
    encoded_windows = np.array(
        [int.from_bytes(window, "little") for window in windows], np.uint64
    )
    assert len(set(model.bytes.window_costs(encoded_windows))) == 1


def test_model_is_independent_of_partitioning(spark, sample, model):
    with settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        refitted = context_mixing.fit_byte_model(
            sample.filter("doc_id >= 100").repartition(4), 22
        )
    np.testing.assert_equal(vars(refitted.counts), vars(model.bytes.counts))
    assert np.array_equal(refitted.parameters, model.bytes.parameters)


@pytest.mark.parametrize("context", [b" the ", b"\n\n\n\n\n", b"\xff\x00zq9"])
def test_next_byte_probabilities_sum_to_one(model, context):
    windows = [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    costs = model.bytes.window_costs(np.array(windows, np.uint64))
    assert np.exp2(-costs).sum() == pytest.approx(1, abs=1e-4)


def test_next_byte_probabilities_sum_to_one_with_history_match(model):
    windows = np.array(
        [int.from_bytes(b" the " + bytes([n]), "little") for n in range(256)]
    )
    odds = model.bytes.window_odds(windows)
    indices = np.arange(256)
    history = np.full(256, 256 + ord("q"), np.int32)
    bits_saved = text_history._AdaptiveMixer(256).code(
        indices, np.zeros(256), indices, history, odds
    )
    assert bits_saved[ord("q")] > 1
    assert np.exp2(
        bits_saved - model.bytes.window_costs(windows)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_trained_mixer_beats_initial_weights_and_zlib_on_unseen_text(model, unseen):
    untrained_model = context_mixing.ByteModel(
        model.bytes.counts, context_mixing.initial_parameters()
    )
    texts = pa.array(unseen)
    trained_bits, untrained_bits = (
        lm.code_lengths(texts)[1].sum() for lm in (model.bytes, untrained_model)
    )
    assert trained_bits < 0.97 * untrained_bits
    assert trained_bits < 0.85 * 8 * len(
        zlib.compress(" ".join(unseen).lower().encode(), 9)
    )


def test_shuffling_words_or_letters_lowers_likelihood(model, unseen):
    text, rng = " ".join(unseen), random.Random(0)
    words = rng.sample(text.split(), len(text.split()))
    letters = rng.sample(text, len(text))
    _, bits = model.bytes.code_lengths(
        pa.array([text, " ".join(words), "".join(letters)])
    )
    assert bits[0] < bits[1] < bits[2] / 2


def test_chunked_code_lengths_match_bitwise_reference(
    model, plain, unseen, monkeypatch
):
    texts = [
        *unseen[:6],
        unseen[0],
        "a line again\n" * 90,
        "a" * 3000,
        *EDGE_CASE_TEXTS[1:7],
    ]
    code_lengths = np.transpose(model.bytes.code_lengths(pa.array(texts)))
    assert np.allclose(code_lengths, [plain.code_length(text) for text in texts])
    monkeypatch.setattr(text_history, "CHUNK_BYTES", 1000)
    for steps in (1, 3):
        monkeypatch.setattr(text_history, "_STEPS_AT_ONCE", steps)
        chunked_lengths = np.transpose(model.bytes.code_lengths(pa.array(texts)))
        assert np.allclose(chunked_lengths, code_lengths, rtol=1e-9)


@pytest.mark.parametrize("window", [b" the e", b"\n\n\n\n\na", b"zq9er ", b"tion \xc3"])
def test_window_cost_matches_bitwise_reference(model, plain, window):
    expected_cost = sum(
        math.log2(1 + math.exp(-odds)) for odds in plain.corpus_odds(window)
    )
    encoded_window = np.array([int.from_bytes(window, "little")], np.uint64)
    assert model.bytes.window_costs(encoded_window)[0] == pytest.approx(
        expected_cost, abs=1e-4
    )


def test_online_learning_reduces_code_length_of_out_of_domain_text(model, monkeypatch):
    rng = random.Random(0)
    words = ["".join(rng.choices("qxzjkvw", k=7)) for _ in range(300)]
    texts = pa.array([" ".join(rng.choices(words, k=3000))])
    _, adaptive_bits = model.bytes.code_lengths(texts)
    monkeypatch.setattr(text_history, "_FIRST_CURVATURE", math.inf)
    _, frozen_bits = model.bytes.code_lengths(texts)
    assert adaptive_bits[0] < 0.9 * frozen_bits[0]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    scored_df = score_documents(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "score"), model
    )
    assert scored_df.columns.count("score") == 1
    assert set(CONFLICTING_COLUMNS) < set(scored_df.columns)
    rows = rows_of(scored_df, "doc_id", "n_tokens", "n_bytes", "score")
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert rows[0][1:] == rows[1][1:] == rows[2][1:] == (1, 1, rows[0][3])
    assert rows[3] == rows[4]
    assert rows[-1][:3] == (None, 4, 11)


def test_model_fitted_on_empty_corpus_scores_eight_bits_per_byte(spark):
    model = fit_language_model(documents(spark, []), table_bits=10)
    assert score_documents(documents(spark, []), model).isEmpty()
    scored_df = score_documents(documents(spark, [(1, "two words")]), model)
    assert rows_of(scored_df, "n_tokens", "n_known", "base_score", "bits_per_byte") == [
        (3, 0, 0, 8)
    ]
