"""Test token alignment and the link index against the tokenizer libraries and reference counts."""

import hashlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cuadre.llm.alignment import Aligner, align_documents
from cuadre.llm.bitmaps import BLOCK, Bitmaps
from cuadre.llm.byte_pairs import BytePairTokenizer
from cuadre.llm.link_index import aligned_documents, index_links
from cuadre.llm.piece_model import read_piece_model
from cuadre.llm.token_ids import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of

SCORE_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
)


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )


def make_aligner() -> Aligner:
    tokenizer_a = BytePairTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))
    return Aligner(
        tokenizer_a, read_piece_model(resolve_tokenizer_path("piece_bpe_32k.model"))
    )


def plain_alignment(
    text: str | None,
) -> tuple[list[int], list[int], list[tuple[int, int, int]]]:
    """Return both token id lists and each group's end offset in A tokens, B tokens and bytes."""
    tokenizer_a, tokenizer_b = libraries()
    ids_b = tokenizer_b.encode(text or "")
    piece_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(id_b)
            else piece.replace("▁", " ").encode()
        )
        for id_b, piece in zip(ids_b, map(tokenizer_b.id_to_piece, ids_b))
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], [], []
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    # Tokens in a byte-level vocabulary have one character per byte.
    ends_a, ends_b = (
        {end: count for count, end in enumerate(accumulate(map(len, tokens)), 1)}
        for tokens in (encoded.tokens, piece_bytes)
    )
    return (
        encoded.ids,
        ids_b,
        [(n, ends_b[end], end) for end, n in ends_a.items() if end in ends_b],
    )


def reference_digest(ids_a: list[int], ids_b: list[int], groups: list[tuple]) -> str:
    serialized = ";".join(
        ",".join(map(str, ids_a[start[0] : end[0]]))
        + "|"
        + ",".join(map(str, ids_b[start[1] : end[1]]))
        for start, end in pairwise([(0, 0), *groups])
    )
    return serialized and hashlib.sha256(serialized.encode()).hexdigest()


def reference_links(
    ids_a: list[int], ids_b: list[int], groups: list[tuple]
) -> list[tuple[int, int]]:
    return [(ids_a[end_a - 1], ids_b[end_b - 1]) for end_a, end_b, _ in groups]


def reference_scores(rows) -> Counter:
    alignments = [plain_alignment(text) for _, text in rows]
    counts = Counter(
        link for alignment in alignments for link in reference_links(*alignment)
    )
    max_counts = defaultdict(int)
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    scores = Counter()
    for (doc_id, _), alignment in zip(rows, alignments):
        links = reference_links(*alignment)
        n_best = sum(counts[k] == max_counts[k[1]] for k in links)
        count_sum = sum(map(counts.get, links))
        scores[
            doc_id,
            *map(len, alignment),
            len(links),
            n_best,
            count_sum,
            reference_digest(*alignment),
        ] += 1
    return scores


@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(0, BLOCK - 1))),
    st.integers(0, 20),
)
def test_bitmap_union_fold_and_arrow_round_trip_match_sets(bits, split_at):
    def list_members(bitmaps: Bitmaps) -> list[tuple[int, int]]:
        return list(zip(*bitmaps.members()))

    parts = (
        np.array(pairs, np.int64).reshape(-1, 2).T
        for pairs in (bits[:split_at], bits[split_at:])
    )
    merged = Bitmaps.union([Bitmaps.of(*part) for part in parts])
    assert list_members(merged) == sorted(set(bits))
    assert list_members(merged.folded(2)) == sorted(
        {(key >> 2, slot) for key, slot in bits}
    )
    keys, serialized = merged.to_arrow()
    restored = list_members(Bitmaps.from_arrow(serialized))
    assert [(keys[n], slot) for n, slot in restored] == list_members(merged)
    assert 0 not in b"".join(serialized.field("bits").to_pylist())


@pytest.fixture(scope="module")
def local_aligner() -> Aligner:
    return make_aligner()


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text() | st.text(" \n\t'sé▁😀漢a1."), min_size=1, max_size=5))
def test_alignment_matches_reference_tokenizers(local_aligner, texts):
    aligned = local_aligner.align(pa.array(texts))
    expected = list(map(plain_alignment, texts))
    actual = [
        (row["ids_a"], row["ids_b"], [tuple(group.values()) for group in row["groups"]])
        for row in aligned.rows().to_pylist()
    ]
    assert actual == expected
    assert local_aligner.digests(aligned).to_pylist() == [
        reference_digest(*alignment) for alignment in expected
    ]


def test_sample_document_scores_match_reference(spark, samples):
    data_dir = str(samples / "sf0.001")
    rows = rows_of(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    result_df = aligned_documents(spark, data_dir)
    assert result_df.dtypes == [
        *((name, "bigint") for name in SCORE_COLUMNS[:-1]),
        (SCORE_COLUMNS[-1], "string"),
    ]
    assert physical_plan(result_df).count("MapInArrow") == 1
    assert Counter(rows_of(result_df)) == reference_scores(rows)


def test_multi_block_postings_count_documents_and_links(spark, as_if_large):
    rows = [
        (n, generate_text(n % 900, 3) + " the" * (n % 70))
        for n in range(2 * BLOCK + 300)
    ]
    index = index_links(documents(spark, rows, partitions=2), make_aligner())
    links_per_doc = [
        Counter(reference_links(*plain_alignment(text))) for _, text in rows
    ]
    doc_freqs = Counter(pair for links in links_per_doc for pair in links)
    counts = sum(links_per_doc, Counter())
    expected = sorted((*pair, doc_freqs[pair], count) for pair, count in counts.items())
    assert rows_of(index.pairs.drop("is_best")) == expected
    assert Counter(rows_of(index.scores(), *SCORE_COLUMNS)) == reference_scores(rows)
    assert "BroadcastHashJoin [id_a" in physical_plan(index.scores())

    ((top_pair, _),) = counts.most_common(1)
    expected = [
        (n, links[top_pair]) for n, links in enumerate(links_per_doc) if links[top_pair]
    ]
    assert rows_of(index.documents_with(*top_pair)) == expected


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (30, "<s> é 😀 <|endoftext|> <0x41> \x00")]
    df = with_conflicting_columns(documents(spark, rows), "n_a", "groups", "block")
    aligner = make_aligner()
    assert Counter(
        rows_of(index_links(df, aligner).scores(), *SCORE_COLUMNS)
    ) == reference_scores(rows)
    for row in align_documents(df, aligner).collect():
        assert (row.ids_a, row.ids_b, list(map(tuple, row.groups))) == plain_alignment(
            row.text
        )
    null_text_index = index_links(df.filter("text IS NULL"), aligner)
    assert rows_of(null_text_index.scores(), *SCORE_COLUMNS) == [
        (0, 0, 0, 0, 0, 0, 0, "")
    ]
    assert index_links(df.limit(0), aligner).scores().isEmpty()
    assert align_documents(df.limit(0), aligner).isEmpty()
