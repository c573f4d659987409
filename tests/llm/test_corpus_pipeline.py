"""Test that each stage's changes reach the packed output. Texts and email address are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cuadre.llm.pseudonyms import SECRET_CONFIG_KEY
from cuadre.llm.token_ids import TOKEN_ID_DTYPE, resolve_tokenizer_path
from cuadre.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of

EMAIL_ADDRESS = "someone.17@mail.example.com"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [
        (n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    rejected = [
        (40, None, "aa"),
        (41, "", None),
        (42, "123 456", "aa"),
        (43, "漢字 仮名", None),
    ]
    duplicates = [
        clean[0],
        (50, *clean[1][1:]),
        (51, replace_words(clean[2][1], 70), None),
    ]
    with_pii = [(n, f"{generate_text(n, 100)} {EMAIL_ADDRESS}", "aa") for n in (60, 61)]
    edge_cases = [
        (70, generate_text(70, 30_000), None),
        (None, generate_text(71, 50), "aa"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean + rejected + duplicates + with_pii + edge_cases),
        "score",
        "pii",
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))
    _, filtered_df, deduped_df, masked_df, packed_df = outputs
    assert filtered_df.dtypes == deduped_df.dtypes == masked_df.dtypes == docs_df.dtypes
    assert rows_of(docs_df.exceptAll(filtered_df), "doc_id") == [
        (40,),
        (41,),
        (42,),
        (43,),
    ]
    assert rows_of(filtered_df.exceptAll(deduped_df), "doc_id") == [(0,), (50,), (51,)]
    changed = rows_of(masked_df.exceptAll(deduped_df), "doc_id", "text", "n_chars")
    assert [(doc_id, len(text)) for doc_id, text, _ in changed] == [
        row[::2] for row in changed
    ]
    assert changed[0][1].split()[-1] == changed[1][1].split()[-1] != EMAIL_ADDRESS
    assert rows_of(packed_df.filter("piece = 0"), "doc_id") == rows_of(
        deduped_df, "doc_id"
    )

    end_to_end_df = corpus_pipeline.run(spark, str(tmp_path))
    assert rows_of(end_to_end_df, *packed_df.columns[:5]) == rows_of(
        packed_df, *packed_df.columns[:5]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_exported_sequences_match_token_ids_of_cleaned_documents(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n % 8, 200 + n % 8 * 150)} {EMAIL_ADDRESS}", "aa")
        for n in range(10)
    ]
    unlabelled_df = documents(spark, [*rows, rows[5], (10, "123")]).drop("lang")
    unlabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="anyone could undo"):
        corpus_pipeline.export(spark, str(tmp_path), f"{tmp_path}/out")
    session_with_secret = spark.newSession()
    session_with_secret.conf.set(SECRET_CONFIG_KEY, "a key made up for the test")
    corpus_pipeline.export(session_with_secret, str(tmp_path), f"{tmp_path}/out")
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/dropped.parquet")) == [
        (5, "repeated_id", 5, "near_duplicates"),
        (8, "near_duplicate", 0, "near_duplicates"),
        (9, "near_duplicate", 1, "near_duplicates"),
        (10, "no_letters", None, "language_id"),
    ]

    cleaned = rows_of(
        spark.read.parquet(f"{tmp_path}/out/documents.parquet"), "doc_id", "text"
    )
    assert [doc_id for doc_id, _ in cleaned] == list(range(8))
    assert not any(EMAIL_ADDRESS in text for _, text in cleaned)
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    expected, actual = [], []
    for doc_id, text in cleaned:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, ids[max(end - 2048, 0) : end]) for end in range(len(ids), 0, -2048)
        ]
    sequences_df = spark.read.parquet(f"{tmp_path}/out/sequences.parquet")
    for _, ids, doc_ids, offsets in rows_of(sequences_df):
        actual += zip(
            doc_ids,
            map(list, np.split(np.frombuffer(ids, TOKEN_ID_DTYPE), offsets[1:])),
        )
    assert sorted(actual) == sorted(expected)
