"""Parse raw chat transcripts into turns with a hidden Markov model, and render them as ChatML.

A line's hidden state is a role plus whether the line starts or continues a turn. Its observed
features are its layout, its shape and the role implied by its marker (:mod:`cuadre.llm.speakers`).
As a result, ``Note:`` inside an answer or ``User:`` inside a code block need not start a turn, and
named or unmarked speakers are assigned a role from the turn order. Spark estimates the model's
probabilities from counts over all labelled transcripts, and the Viterbi algorithm decodes the most
likely state sequence for each new transcript.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from operator import eq, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cuadre.llm.frames import per_text, with_struct_fields
from cuadre.llm.speakers import (
    LineLayout,
    NameRoleMap,
    Transcript,
    find_markers,
    default_name_roles,
)
from cuadre.sources.scratch import materialize

ROLES = ("user", "assistant", "system", "tool")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_LINE_BREAK = re.compile(r"\r?\n")
# Transcripts with these prefixes have several turns per line, so they are also split at turn tags.
_INLINE_TEMPLATE = re.compile(
    r"(?:<s> ?)?\[INST\]|<\|(?:begin_of_text|start_header_id)\|>"
)
_INLINE_BREAK = re.compile(
    r"\r?\n|(?=\[/INST\])|</s> ?(?=<s>|\[INST\])|(?<=<\|eot_id\|>)(?=<)"
)
_CLOSING_TAG = re.compile(r"(?:<\|(?:im_end|end|eot_id)\|>|<end_of_turn>)\Z")
_CONTROL_TAG = re.compile(r"<\|(im_start|im_end)\|>")

_NUM_SHAPES = 3
# Minimum share of all markers for a name to be learned. This bounds the model's name vocabulary.
_MIN_NAME_SHARE = 1e-4
# Smoothing pseudocount for unexpected events; expected events get a pseudocount of 1.
_UNEXPECTED_EVENT_PROB = 1e-3
# Probability reserved for out-of-order turns, even if the training data contains none.
_OUT_OF_ORDER_PROB = 0.05

_TURN_TYPE = pa.struct(
    {
        "role": pa.string(),
        "content": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
PARSED_TRANSCRIPT_TYPE = pa.struct(
    {"turns": pa.list_(_TURN_TYPE), "rendered": pa.string()}
)


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. State ``2 * r`` starts a turn of role ``r``; ``2 * r + 1`` extends it.

    ``transitions`` has one row per previous state, plus a final row of initial probabilities.
    ``emissions`` has one row per feature value. ``names`` holds the speaker names that almost
    always map to a single role, or to no role.
    """

    roles: Sequence[str]
    names: NameRoleMap
    transitions: np.ndarray
    emissions: np.ndarray

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Return the role and content of each turn, dropping speaker markers but no content."""
        is_inline = uses_inline_template(text)
        lines = split_lines(strip_transcript_end(text.lstrip(), is_inline), is_inline)
        if lines == [""]:
            return []
        transcript = Transcript(lines, self.names)
        _, states = max(map(self._read, self.evidence(transcript)), key=itemgetter(0))
        return [
            (role, strip_turn_content(raw))
            for role, raw in self.raw_turns(transcript, states)
        ]

    def evidence(self, transcript: Transcript) -> list[np.ndarray]:
        """Return emission log probabilities (lines x states) for each candidate role assignment."""
        observations = (
            _extract_features(transcript, assignment, self.roles)
            for assignment in transcript.casts
        )
        return [self.emissions[features].sum(axis=1) for features in observations]

    def raw_turns(
        self, transcript: Transcript, states: Sequence[int]
    ) -> list[tuple[str, str]]:
        """Group lines into turns by state, returning each role and the text after its marker."""
        turn_starts = [i for i, state in enumerate(states) if state % 2 == 0]
        turns = []
        for start, end in pairwise([*turn_starts, len(states)]):
            speaker = transcript.speakers[start]
            text = "\n".join(transcript.lines[start:end])
            turns.append(
                (self.roles[states[start] // 2], text[speaker.end if speaker else 0 :])
            )
        return turns

    def likeliest_states(
        self,
        log_emissions: np.ndarray,
        prev_state: int = -1,
        final_state: int | None = None,
    ) -> list[int]:
        """Return the Viterbi path, optionally constrained by ``prev_state`` and ``final_state``."""
        best_scores = self.transitions[prev_state] + log_emissions[0]
        backpointers = np.zeros(log_emissions.shape, np.int16)
        for line in range(1, len(log_emissions)):
            path_scores = best_scores[:, None] + self.transitions[:-1]
            backpointers[line] = path_scores.argmax(axis=0)
            best_scores = path_scores.max(axis=0) + log_emissions[line]
        states = [int(best_scores.argmax()) if final_state is None else final_state]
        for predecessors in backpointers[:0:-1]:
            states.append(int(predecessors[states[-1]]))
        return states[::-1]

    def _read(self, log_emissions: np.ndarray) -> tuple[float, list[int]]:
        """Return the log probability and states of the Viterbi path."""
        states = self.likeliest_states(log_emissions)
        log_transitions = self.transitions[[-1, *states[:-1]], states]
        return (
            log_transitions.sum() + log_emissions[np.arange(len(states)), states].sum(),
            states,
        )


def fit_transcript_model(
    labelled: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Fit the model on transcripts split into ``segments``, an array of ``role`` and ``text``.

    Each segment's text is one raw turn, including its marker; joining the texts with newlines gives
    the transcript. Null text is treated as empty, and segments whose role is not in ``roles`` are
    not counted. A model fitted on no rows relies on markers alone.
    """
    segments = labelled.select("segments")
    names = default_name_roles(roles) | _learn_name_roles(segments, roles)
    schema = "event bigint, state bigint, count bigint"
    counts = (
        segments.mapInArrow(partial(_count_events, roles, names), schema)
        .groupBy("event", "state")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    offsets = _event_offsets(roles)
    count_matrix = np.zeros((offsets[-1], 2 * len(roles)))
    count_matrix[counts["event"].to_numpy(), counts["state"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    *feature_counts, transition_counts = np.split(count_matrix, offsets[1:-1])
    return TranscriptModel(
        tuple(roles),
        names,
        _estimate_transitions(transition_counts),
        _estimate_emissions(*feature_counts),
    )


def format_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each full ``transcript``, adding or replacing ``turns`` and ``rendered`` (ChatML).

    Each turn has a ``role``, its ``content`` without the marker or surrounding whitespace, and the
    ``start`` and ``end`` code point offsets of that content in the rendered text, for loss masking.
    Pipes are stripped from the two ChatML tags within content to prevent turn injection. Null or
    blank transcripts have no turns. Ties between equally likely parses go to the earlier role. All
    rows are preserved, and empty input gives empty output.
    """

    def parse_batch(texts: pa.Array) -> pa.StructArray:
        return pa.array(
            [render_chatml(model.parse(text)) for text in texts.to_pylist()],
            PARSED_TRANSCRIPT_TYPE,
        )

    return_type = from_arrow_type(PARSED_TRANSCRIPT_TYPE).simpleString()
    return with_struct_fields(
        transcripts, per_text(parse_batch, return_type, "transcript")
    )


def format_with_holdout(
    labelled: DataFrame,
    held_out: Column,
    formatter: Callable[[DataFrame, TranscriptModel], DataFrame] = format_transcripts,
) -> DataFrame:
    """Fit on the ``segments`` of rows outside the holdout set, then format all transcripts.

    Also adds ``held_out`` and ``roles_recovered``, which is true if parsed roles match the labels.
    """
    model = fit_transcript_model(labelled.where(~held_out))
    roles_match = F.col("turns.role").eqNullSafe(F.col("segments.role"))
    formatted = formatter(labelled, model)
    return formatted.withColumns({"held_out": held_out, "roles_recovered": roles_match})


def uses_inline_template(transcript: str) -> bool:
    """Return whether the transcript uses a chat template with several turns per line."""
    return bool(_INLINE_TEMPLATE.match(transcript.lstrip()))


def strip_transcript_end(text: str, is_inline: bool) -> str:
    """Strip trailing whitespace and, for inline templates, the end-of-sequence tag."""
    return text.rstrip().removesuffix("</s>" * is_inline)


def split_lines(text: str, is_inline: bool) -> list[str]:
    """Split text into lines, one per HMM step. Inline templates are also split at turn tags."""
    return (_INLINE_BREAK if is_inline else _LINE_BREAK).split(text)


def strip_turn_content(raw: str) -> str:
    """Strip surrounding whitespace and the closing tag from a turn's content."""
    return _CLOSING_TAG.sub("", raw.strip()).strip()


def _learn_name_roles(segments: DataFrame, roles: Sequence[str]) -> NameRoleMap:
    """Find frequent names that almost always start a turn of one role, or almost never a turn."""
    name_stats = materialize(
        segments.mapInArrow(
            partial(_count_names, roles), "name string, role string, count bigint"
        )
        .groupBy("name", "role")
        .agg(F.sum("count").alias("count"))
        .groupBy("name")
        .agg(
            F.max(F.struct("count", "role")).alias("usual"),
            F.sum("count").alias("uses"),
        )
    )
    is_common = (
        F.col("uses") > 1 + name_stats.agg(F.sum("uses")).scalar() * _MIN_NAME_SHARE
    )
    is_consistent = F.col("usual.count") > (1 - _OUT_OF_ORDER_PROB) * F.col("uses")
    return dict(
        name_stats.where(is_common & is_consistent)
        .select("name", "usual.role")
        .collect()
    )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=0)


def _estimate_emissions(
    layout_counts: np.ndarray, shape_counts: np.ndarray, hint_counts: np.ndarray
) -> np.ndarray:
    """Estimate emission log probabilities from layout, shape and role hint counts.

    Layout and continuation counts are pooled across roles to avoid bias for or against rare roles.
    """
    num_roles = layout_counts.shape[1] // 2

    def pool_across_roles(counts: np.ndarray) -> np.ndarray:
        return np.tile(counts.reshape(len(counts), num_roles, 2).sum(axis=1), num_roles)

    is_start = np.arange(2 * num_roles) % 2 == 0
    is_expected = (np.arange(len(LineLayout)) == LineLayout.SPEAKER)[
        :, None
    ] == is_start
    hint_probs = np.ones(hint_counts.shape)
    hint_probs[:-1, is_start] = _normalize_counts(
        hint_counts[:-1, is_start] + np.eye(num_roles) + _UNEXPECTED_EVENT_PROB
    )
    layout_probs = _normalize_counts(
        pool_across_roles(layout_counts) + is_expected + _UNEXPECTED_EVENT_PROB
    )
    shape_prior = _normalize_counts(pool_across_roles(shape_counts) + 1)
    shape_probs = (
        _normalize_counts(shape_counts * is_start + shape_prior) + shape_prior
    ) / 2
    return np.log(np.vstack([layout_probs, shape_probs, hint_probs]))


def _estimate_transitions(counts: np.ndarray) -> np.ndarray:
    """Estimate transition log probabilities from transition counts.

    All roles share one continuation probability. The next role depends only on the current role.
    """
    num_roles = counts.shape[1] // 2
    non_initial_counts = counts[:-1]
    continue_prob = (non_initial_counts[:, 1::2].sum() + 1) / (
        non_initial_counts.sum() + 2
    )
    next_role_counts = (
        np.vstack(
            [
                non_initial_counts[::2, ::2] + non_initial_counts[1::2, ::2],
                counts[-1, ::2],
            ]
        )
        + _UNEXPECTED_EVENT_PROB
    )
    next_role_probs = (1 - _OUT_OF_ORDER_PROB) * _normalize_counts(
        next_role_counts.T
    ).T + _OUT_OF_ORDER_PROB / num_roles
    transitions = np.full(counts.shape, -np.inf)
    states = np.arange(2 * num_roles)
    transitions[:-1, ::2] = np.log((1 - continue_prob) * next_role_probs[states // 2])
    transitions[states, states | 1] = np.log(continue_prob)
    transitions[-1, ::2] = np.log(next_role_probs[-1])
    return transitions


def render_chatml(turns: Iterable[tuple[str, str]]) -> dict:
    """Render turns as ChatML and record the offsets of each turn's content."""
    rows, parts, offset = [], [], 0
    for role, raw in turns:
        header = f"{TURN_START}{role}\n"
        content = _CONTROL_TAG.sub(r"<\1>", raw)
        start = offset + len(header)
        rows.append((role, content, start, start + len(content)))
        parts.append(f"{header}{content}{TURN_END}\n")
        offset += len(parts[-1])
    return {"turns": rows, "rendered": "".join(parts)}


def _event_offsets(roles: Sequence[str]) -> list[int]:
    """Return event id offsets for layouts, shapes, role hints and transitions, then the total."""
    return list(
        accumulate(
            [0, len(LineLayout), _NUM_SHAPES, len(roles) + 1, 2 * len(roles) + 1]
        )
    )


def _extract_features(
    transcript: Transcript, assignment: Sequence, roles: Sequence[str]
) -> np.ndarray:
    """Encode each line's layout, shape (plain, question or indent/quote/bullet) and role hint."""
    shapes = [
        1 if line.endswith("?") else 2 * (line[:1] in " \t>-")
        for line in transcript.lines
    ]
    role_hints = [
        roles.index(role) if role in roles else len(roles) for role in assignment
    ]
    return (
        np.transpose([transcript.layouts, shapes, role_hints])
        + _event_offsets(roles)[:3]
    )


def _count_names(
    roles: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"name": pa.string(), "role": pa.string(), "count": pa.int64()})
    for batch in batches:
        counts: Counter[tuple[str, str | None]] = Counter()
        for segments in filter(None, batch["segments"].to_pylist()):
            lines, states = _labelled_lines(segments, roles)
            for marker, state in zip(find_markers(lines), states):
                if marker and not marker.is_phrase and state is not None:
                    counts[marker.name, None if state % 2 else roles[state // 2]] += 1
        rows = [dict(zip(schema.names, (*key, count))) for key, count in counts.items()]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _count_events(
    roles: Sequence[str], names: NameRoleMap, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count emissions and transitions, using the role assignment that best matches the labels."""
    transition_offset = _event_offsets(roles)[3]
    for batch in batches:
        counts: Counter[tuple[int, int]] = Counter()
        for segments in filter(None, batch["segments"].to_pylist()):
            lines, states = _labelled_lines(segments, roles)
            transcript = Transcript(lines, names)
            true_roles = [
                None if state is None else roles[state // 2] for state in states
            ]
            assignment = max(
                transcript.casts,
                key=lambda candidate: sum(map(eq, candidate, true_roles)),
            )
            features = _extract_features(transcript, assignment, roles)
            prev_states = [2 * len(roles), *states]
            for values, prev_state, state in zip(
                features.tolist(), prev_states, states
            ):
                if state is not None:
                    events = (
                        values
                        if prev_state is None
                        else [*values, transition_offset + prev_state]
                    )
                    counts.update((event, state) for event in events)
        rows = np.array(
            [(*key, count) for key, count in counts.items()], np.int64
        ).reshape(-1, 3)
        yield pa.record_batch(list(rows.T), names=["event", "state", "count"])


def _labelled_lines(
    segments: Sequence[dict | None], roles: Sequence[str]
) -> tuple[list[str], list[int | None]]:
    lines, states = [], []
    for segment in segments:
        role, text = (segment["role"], segment["text"]) if segment else (None, None)
        segment_lines = _LINE_BREAK.split(text or "")
        lines += segment_lines
        if role in roles:
            states += [
                2 * roles.index(role) + (i > 0) for i in range(len(segment_lines))
            ]
        else:
            states += [None] * len(segment_lines)
    return lines, states
