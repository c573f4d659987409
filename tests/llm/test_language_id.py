"""Tests for language identification on held-out documents and against exact n-gram sets."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cuadre.llm.language_id import (
    FilterRules,
    document_languages,
    fit_language_filters,
    identify_languages,
    validate_languages,
    filter_identified_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of

TRAINING_ROWS = [
    (n, generate_text(n, 60 - n % 3 * 10, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 20)
]


def ngrams(text: str) -> Counter:
    padded = [f" {word} " for word in text.split()]
    spans = (
        (word, *span)
        for word in padded
        for span in combinations(range(len(word) + 1), 2)
    )
    grams = (word[start:end] for word, start, end in spans if end - start <= 4)
    return Counter(gram for gram in grams if gram != " ")


@pytest.fixture(scope="module")
def filters(spark):
    edge_case_rows = [(doc_id, text, "aa") for doc_id, text in EDGE_CASE_ROWS[:5]]
    return fit_language_filters(
        documents(spark, [*TRAINING_ROWS, *edge_case_rows, (None, "zzz", None)])
    )


def test_identifies_language_of_held_out_documents(spark, sample_folder):
    labels_df = spark.read.parquet(f"{sample_folder}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions_df = document_languages(spark, sample_folder).join(labels_df, "doc_id")
    rows = rows_of(predictions_df, "held_out", "lang", "lang_pred", "score")
    is_correct = [
        lang == predicted for held_out, lang, predicted, _ in rows if held_out
    ]
    assert len(rows) == labels_df.count()
    assert sum(is_correct) >= 0.98 * len(is_correct) > 200
    assert all(0 <= row[3] <= 1 for row in rows)


@pytest.mark.parametrize(("slots", "tolerance"), [(1 << 21, 1e-6), (1500, 0.08)])
def test_corrected_score_matches_known_ngram_fraction(spark, slots, tolerance):
    rules = FilterRules(min_ratio=0, slots=slots)
    fitted_filters = fit_language_filters(documents(spark, TRAINING_ROWS), rules)
    known_ngrams = ngrams(
        " ".join(text for _, text, lang in TRAINING_ROWS if lang == "aa")
    )
    foreign_text = " ".join(chr(0x4E00 + n) + chr(0x6E00 + n) for n in range(2000))
    text = f"{generate_text(99, 400)} {foreign_text}"
    known_fraction = (
        sum(n for gram, n in ngrams(text).items() if gram in known_ngrams)
        / ngrams(text).total()
    )
    prediction = fitted_filters.predict(pa.array([text]))[0].as_py()
    assert (prediction["lang_pred"], prediction["score"]) == (
        "aa",
        pytest.approx(known_fraction, abs=tolerance),
    )
    assert (
        fitted_filters.false_positive_rates[fitted_filters.languages.index("aa")] > 0.2
    ) == (slots == 1500)


def test_supports_more_than_64_languages_up_to_max_languages(spark):
    rows = [
        (n, "".join(chr(0x4E00 + 9 * n + k) for k in range(9)), f"l{n}")
        for n in range(70)
    ]
    df = documents(spark, rows)
    predictions_df = identify_languages(
        df, fit_language_filters(df, FilterRules(slots=1 << 14))
    )
    assert predictions_df.filter("lang = lang_pred AND score > 0.99").count() == 70
    with pytest.raises(ValueError, match="more than 69"):
        fit_language_filters(df, FilterRules(max_languages=69))


def test_predicts_from_full_text_and_scores_unknown_script_as_zero(filters):
    texts = [
        f"{generate_text(1, 3000, 'bb')} {generate_text(1, 9000, 'cc').upper()}",
        "漢字",
    ]
    mixed_prediction, unknown_prediction = filters.predict(pa.array(texts)).to_pylist()
    assert mixed_prediction["lang_pred"] == "cc"
    assert unknown_prediction == {
        "lang_pred": filters.languages[0],
        "score": 0,
        "lead": 0,
    }


def test_filter_drops_unknown_and_mixed_languages_but_allows_short_quotes(
    spark, filters
):
    mixed_text = f"{generate_text(1, 500, 'aa')} {generate_text(1, 440, 'cc')}"
    texts = [
        generate_text(1, 50),
        f"{generate_text(1, 90)} {generate_text(1, 10, 'cc')}",
        mixed_text,
        "ελληνικό κείμενο",
    ]
    df = documents(spark, enumerate(texts))
    assert rows_of(filter_identified_documents(df, filters), "doc_id") == [(0,), (1,)]
    assert (
        filter_identified_documents(df, filters, min_score=0.4, max_foreign=1).count()
        == 3
    )


@pytest.mark.parametrize("relabelled", [1, 8, 124])
def test_validation_tolerates_two_labels_for_one_language(
    spark, sample_folder, relabelled
):
    documents_df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    rows = sorted(
        rows_of(documents_df, "doc_id", "text", "lang"), key=lambda row: -len(row[1])
    )
    english, french = ([row for row in rows if row[2] == lang] for lang in ("en", "fr"))
    rows_to_relabel = set(english[10:][:relabelled])
    noisy_rows = [
        (*row[:2], "en-GB") if row in rows_to_relabel else row for row in rows
    ]
    fitted_filters = fit_language_filters(documents(spark, noisy_rows))
    pairs = zip(english[20:40], french[10:30])
    mixed_rows = [
        (None, f"{en_row[1][:900]} {fr_row[1][:900]}", "both")
        for en_row, fr_row in pairs
    ]
    validated_df = validate_languages(
        documents(spark, english + mixed_rows), fitted_filters
    )
    reason_counts = Counter(rows_of(validated_df, "row.lang", "reason"))
    assert reason_counts["en", None] >= 0.99 * len(english)
    assert reason_counts["both", "mixed_languages"] >= 0.9 * len(mixed_rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark, filters):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "LANG_PRED"
    )
    rows = rows_of(identify_languages(df, filters), "doc_id", "lang_pred", "score")
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert [row for row in rows if row[1] not in SYLLABLES] == [
        (n, "und", 0) for n in (0, 1, 2, 4)
    ]
    filtered_df = filter_identified_documents(df, filters, min_score=0.9)
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert rows_of(filtered_df) == rows_of(df.filter(F.col("doc_id").isin(3, 8, 20)))


def test_handles_unlabelled_training_data_and_empty_input(spark, filters):
    unlabelled_df = documents(spark, [(1, "words"), (2, "123"), (3, None)])
    empty_filters = fit_language_filters(unlabelled_df)
    assert (
        rows_of(identify_languages(unlabelled_df, empty_filters), "lang_pred", "score")
        == [("und", 0)] * 3
    )
    assert rows_of(
        filter_identified_documents(unlabelled_df, empty_filters), "doc_id"
    ) == [(1,)]
    assert identify_languages(documents(spark, []), filters).isEmpty()
