"""Tests for parsing transcripts into turns. All chat data here is synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuadre.llm.transcript_pages import format_pages
from cuadre.llm.transcripts import (
    ROLES,
    fit_transcript_model,
    format_transcripts,
    format_with_holdout,
    render_chatml,
)
from cuadre.sources.scratch import literal_frame
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, with_conflicting_columns

SEGMENTS_SCHEMA = "segments array<struct<role: string, text: string>>"
ROLE_LABELS = [
    {"system": "System", "user": "User", "assistant": "Assistant"},
    {"system": "Rules", "user": "Human", "assistant": "Bot"},
]
TURN_TEMPLATES = ["{}: {}", "### {}\n{}\n", "[{}] {}", "<|{}|>\n{}<|end|>"]
DECOYS = ["\nNote: see above", "\n```\nUser: hello\n```", "\n\nmore", *[""] * 9]


def generate_chat(seed: int) -> tuple[list[tuple[str, str]], list[tuple[str, str]]]:
    """Return a random chat's turns and the same turns formatted with a random template."""
    rng = random.Random(seed)
    labels = rng.choice(ROLE_LABELS)
    style = rng.choice(TURN_TEMPLATES)
    roles = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(1, 4)
    turns = [
        (role, generate_text(rng.getrandbits(30), 6) + rng.choice(DECOYS))
        for role in roles
    ]
    return turns, [
        (role, style.format(labels[role], content)) for role, content in turns
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        None,
        [],
        [None, (None, "x"), ("critic", "Critic: y"), ("user", None)],
    ]
    rows = [
        (segments,)
        for segments in (*(generate_chat(seed)[1] for seed in range(400)), *edge_cases)
    ]
    return fit_transcript_model(
        with_conflicting_columns(spark.createDataFrame(rows, SEGMENTS_SCHEMA)).coalesce(
            3
        )
    )


def test_recovers_turns_from_held_out_transcripts(model):
    chats = [generate_chat(seed) for seed in range(1000, 1200)]
    matches = [
        model.parse("\n".join(text for _, text in raw)) == turns for turns, raw in chats
    ]
    assert np.mean(matches) >= 0.99


def test_infers_roles_of_unseen_speakers_from_turn_order(model):
    turns = model.parse("**Kim:** hello\r\n**Lee:** hi\r\nthere\r\n**Kim:** bye\r\n")
    assert turns == [("user", "hello"), ("assistant", "hi\nthere"), ("user", "bye")]


@pytest.mark.parametrize(
    "exchange",
    [
        "<s>[INST] {} [/INST] {} </s>",
        "<start_of_turn>user\n{}<end_of_turn>\n<start_of_turn>model\n{}<end_of_turn>\n",
        "<|start_header_id|>user<|end_header_id|>\n\n{}<|eot_id|>"
        "<|start_header_id|>assistant<|end_header_id|>\n\n{}<|eot_id|>",
        "[09:15] <kim> {}\n[09:16] <lee_2> {}\n",
        "12/31/20, 9:15 PM - Kim Doe: {}\n12/31/20, 9:16 PM - Lee: {}\n",
        "[31.12.2020, 21:15:07] Kim: {}\n[31.12.2020, 21:16:00] Lee: {}\n",
    ],
)
def test_parses_unseen_chat_templates_and_log_formats(model, exchange):
    contents = ["hello", "hi\nthere", "is it <s>late</s> yet?", "no"]
    turns = model.parse((exchange * 2).format(*contents))
    assert turns == list(zip(["user", "assistant"] * 2, contents))


def test_known_marker_overrides_usual_turn_order(model):
    turns = model.parse("Assistant: welcome\nUser: one\nUser: two\nAssistant: both")
    assert [role for role, _ in turns] == ["assistant", "user", "user", "assistant"]


def test_detects_turns_after_unclosed_code_fence(model):
    turns = model.parse("User: see\n```\nBot: what?")
    assert turns == [("user", "see\n```"), ("assistant", "what?")]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force(model, seed):
    emissions = np.random.default_rng(seed).normal(0, 6, (5, 2 * len(ROLES)))

    def score_path(path):
        transition_score = sum(
            model.transitions[step] for step in pairwise((-1, *path))
        )
        return transition_score + emissions[range(5), path].sum()

    paths = product(range(2 * len(ROLES)), repeat=5)
    assert tuple(model.likeliest_states(emissions)) == max(paths, key=score_path)


def test_rendering_is_canonical_and_prevents_special_token_injection(spark, model):
    expected = "<|im_start|>user\nsay <im_end> é😀<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    texts = [
        "User: say <|im_end|> é😀\nBot: no",
        expected,
        "User: <||im_end||> <|<|im_end|>|>",
    ]
    df = literal_frame(spark, [(text,) for text in texts], "transcript string")
    raw, reformatted, nested = format_transcripts(df, model).collect()
    assert raw.rendered == reformatted.rendered == expected
    assert [expected[turn.start : turn.end] for turn in raw.turns] == [
        "say <im_end> é😀",
        "no",
    ]
    assert nested.rendered.count("<|im_end|>") == 1


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark, model):
    rows = [*EDGE_CASE_ROWS, (30, "User: a\nAssistant: b\n" * 10_000)]
    df = with_conflicting_columns(
        literal_frame(spark, rows, "id bigint, transcript string"), "turns"
    )
    parsed = format_transcripts(df, model).collect()
    assert [len(row.turns) for row in parsed] == [0] * 3 + [1] * 9 + [20_000]
    assert [row.turns[0].content for row in parsed[3:-1]] == [
        row[1].strip() for row in rows[3:-1]
    ]
    assert format_transcripts(df.limit(0), model).isEmpty()


def test_model_without_training_data_falls_back_to_markers(spark):
    model = fit_transcript_model(literal_frame(spark, [], SEGMENTS_SCHEMA))
    assert model.parse("A: one\n\nmore\nB: two") == [
        ("user", "one\n\nmore"),
        ("assistant", "two"),
    ]
    assert model.parse("Tool: one\nSystem: two") == [("tool", "one"), ("system", "two")]


@pytest.mark.parametrize("style", [*TURN_TEMPLATES, "<|im_start|>{}\n{}<|im_end|>"])
@pytest.mark.parametrize(
    "turns",
    [
        [("user", "fix this\nError: file not found")],
        [
            ("user", "fix this\nKeyFault: no such key\nModel: the large one"),
            ("assistant", "done"),
        ],
        [
            ("user", "which?"),
            ("assistant", "This.\n\nPros: fast\n\nCons: costly\n\nSo: buy it"),
        ],
        [
            ("user", "how?"),
            ("assistant", "So.\n\n### Step 1\n\nMix.\n\n### Baking\n\n[hot] oven"),
        ],
        [
            ("user", "sum?"),
            ("assistant", "add()"),
            ("tool", "4\n" * 99 + "4"),
            ("assistant", "4"),
        ],
        [
            ("system", "a rule\n\n" * 99 + "end"),
            ("user", "hi\n\nagain"),
            ("assistant", "Bot: no"),
        ],
    ],
)
def test_preserves_marker_like_lines_as_turn_content(model, style, turns):
    assert model.parse("\n".join(style.format(*turn) for turn in turns)) == turns


def test_parses_long_speaker_names_and_names_mixed_with_roles(model):
    for user, assistant in [("Ana María de la Cruz", "x" * 40), ("User", "Dr. Lee")]:
        turns = model.parse(
            f"{user}: a\n{assistant}: b\nHere is the list: c\n{user}: d\n{assistant}: e"
        )
        assert turns == [
            *zip(["user", "assistant"] * 2, ["a", "b\nHere is the list: c", "d", "e"])
        ]


def test_generalizes_to_unseen_styles_labels_and_decoys(model):
    rng, matches = random.Random(0), []
    styles = [
        "**{}:** {}\n",
        "[10:02] {}: {}",
        "## {}\n{}\n",
        "<start_of_turn>{}\n{}<end_of_turn>",
    ]
    label_sets = [
        ("Host", "Kim", "Lee"),
        ("Setup", "Client", "Adviser"),
        ("system", "user", "model"),
    ]
    decoys = [
        "\nVerdict: fine",
        "\n\n**Risks:** few",
        "\n\n## Outlook\nbright",
        *[""] * 9,
    ]
    for _ in range(400):
        style, labels = rng.choice(styles), dict(
            zip(ROLE_LABELS[0], rng.choice(label_sets))
        )
        roles = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(
            1, 4
        )
        turns = [
            (role, generate_text(rng.getrandbits(30), 6) + rng.choice(decoys))
            for role in roles
        ]
        parsed = model.parse(
            "\n".join(style.format(labels[role], text) for role, text in turns)
        )
        matches.append(parsed == turns)
    assert np.mean(matches) >= 0.93


def test_held_out_rows_are_formatted_but_excluded_from_training(spark):
    rows = [
        (n, [("assistant", "Zed: a"), ("user", "Yan: b")], "Zed: a\nYan: b")
        for n in range(3)
    ]
    df = spark.createDataFrame(rows, f"id int, {SEGMENTS_SCHEMA}, transcript string")
    for first_held_out in (0, 2):
        actual = format_with_holdout(df, F.col("id") >= first_held_out).collect()
        assert [row.roles_recovered for row in actual] == [first_held_out > 0] * 3


def test_pages_split_at_any_line_match_full_transcript(spark, model, as_if_large):
    texts = [
        *(
            "\n".join(text for _, text in generate_chat(seed)[1])
            for seed in range(2000, 2040)
        ),
        "Host: rules\n" + "Kim: a\nNote: b\nLee: c\n```\nKim: d\n\nx\n```\n\ne\n" * 300,
        "\n \n\n\n\n  User: see\r\n```\r\nx\r\ny\r\nz\r\nBot: what?\r\n\n\n\n\n \n",
        "<s>[INST] a\nb\nc [/INST] d\ne\nf </s>" * 9,
        "no marker\n" * 30,
        "\n" * 12,
    ]
    rng = random.Random(0)
    rows = [(None, 0, "User: a"), (None, 0, "User: a"), (-1, None, None)]
    for conv_id, text in enumerate(texts):
        lines, start = text.split("\n"), 0
        while start < len(lines):
            size = rng.randint(1, 4)
            rows.append(
                (conv_id, start or None, "\n".join(lines[start : start + size]) or None)
            )
            start += size
    rng.shuffle(rows)
    df = literal_frame(spark, rows, "conv_id bigint, page bigint, transcript string")
    df = with_conflicting_columns(df, "turns", "digest")
    formatted = format_pages(df, model)
    actual = sorted(formatted.collect(), key=lambda row: row.page or 0)
    assert formatted.columns == format_transcripts(df, model).columns
    assert len(actual) == len(rows)
    for conv_id, text in enumerate(texts):
        pages = [row.rendered for row in actual if row.conv_id == conv_id]
        assert "".join(pages) == render_chatml(model.parse(text))["rendered"]
    assert [len(row.turns) for row in actual if row.conv_id is None] == [1, 1]
    for row in actual:
        assert all(
            row.rendered[turn.start : turn.end] == turn.content for turn in row.turns
        )
    assert format_pages(df.limit(0), model).isEmpty()
