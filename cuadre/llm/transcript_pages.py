"""Distributed page-by-page parsing of transcripts too long for one task, as if parsed whole.

1. Derive each page's boundary context and its transcript's marker counts from small summaries.
2. Reduce each page's lines to a max-plus matrix: the best log probability of going from each state
   before the page to each state on its last line.
3. Run the Viterbi algorithm over a transcript's matrices to decode the page boundary states.
4. Decode each page between its boundary states, and merge leading lines into the turn they continue.

One task holds a transcript's matrices (about 1 KB per page) and its distinct marker names. It never
holds more text than one page and the turns that start on it.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cuadre.llm.frames import unpack_row, sanitise_text
from cuadre.llm.speakers import (
    PageContext,
    Transcript,
    find_markers,
    is_fence,
    count_markers,
)
from cuadre.llm.transcripts import (
    PARSED_TRANSCRIPT_TYPE,
    TranscriptModel,
    format_transcripts,
    uses_inline_template,
    render_chatml,
    split_lines,
    strip_turn_content,
    strip_transcript_end,
)
from cuadre.operators.joins import lookup
from cuadre.sources.scratch import materialize

_PAGE_SUMMARY_TYPE = pa.struct(
    dict.fromkeys(["has_text", "ends_in_text", "is_inline"], pa.bool_())
    | dict.fromkeys(["fences", "inline_fences"], pa.int64())
)
_MARKER_COUNTS_TYPE = pa.list_(
    pa.struct({"style": pa.int64(), "name": pa.string(), "uses": pa.int64()})
)
_BOUNDARY_STATES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["number", "cast", "before", "last"], pa.int64()))
)
_RAW_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "raw": pa.string()}))
_PAGE_SPLIT_TYPE = pa.struct({"lead": pa.string(), "opened": _RAW_TURNS_TYPE})


def format_pages(
    pages: DataFrame, model: TranscriptModel, key: str = "conv_id"
) -> DataFrame:
    """Apply :func:`format_transcripts`, treating rows sharing a ``key`` as one transcript's pages.

    The transcript is the page texts ordered by ``page`` and joined with newlines. Each row gets the
    complete turns that start on it, so concatenating ``rendered`` across pages gives the rendered
    transcript. Results can differ from unpaged parsing only when parses are equally likely.

    A null text is treated as an empty line. Null pages sort first, and ties are broken by text
    hash; a duplicate row counts as another page. A row with a null key is its own transcript. All
    rows and columns are preserved, and empty input returns an empty result.
    """
    digest = F.xxhash64("page", "transcript").alias("digest")
    rows = pages.select(
        F.col(key).alias("key"), "page", digest, F.struct("*").alias("row")
    )
    multi_page_keys = materialize(
        rows.groupBy("key").count().where("count > 1").select("key").dropna()
    )
    if multi_page_keys.isEmpty():
        return format_transcripts(pages, model)
    single_page, multi_page = (
        lookup(rows, multi_page_keys, ["key"], ["digest"], how)
        for how in ("anti", "semi")
    )
    # Materialize so that the generated row ids stay stable across task retries.
    numbered = materialize(
        multi_page.withColumn("number", F.monotonically_increasing_id())
    )
    texts = numbered.select("*", "row.transcript").drop("row")
    pages_with_context = _with_page_context(
        texts.withColumn("transcript", sanitise_text("transcript")), model
    )
    formatted = numbered.join(
        _merge_cross_page_turns(_split_pages_into_turns(pages_with_context, model)),
        "number",
        "left",
    )
    output_columns = {
        "turns": F.coalesce("turns", F.array()),
        "rendered": F.concat_ws("", "rendered"),
    }
    multi_page_result = unpack_row(
        formatted.withColumns(output_columns), *output_columns
    )
    return format_transcripts(single_page.select("row.*"), model).union(
        multi_page_result
    )


def _with_page_context(texts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Drop leading and trailing blank pages, and attach the context needed to parse the rest.

    ``place`` is the page's position, ``sheet`` holds its text and boundary flags, and ``census``
    holds its transcript's marker counts.
    """
    summary = _apply_arrow_udf(_summarize_page, _PAGE_SUMMARY_TYPE, "transcript").alias(
        "of"
    )
    summaries = texts.select("key", "page", "digest", "number", summary)
    ordered_window = Window.partitionBy("key").orderBy("page", "digest", "number")
    transcript_window = Window.partitionBy("key")
    position = F.col("place")
    nonblank_position = F.when(F.col("of.has_text"), position)
    transcript_columns = {
        "first": F.min(nonblank_position).over(transcript_window),
        "last": F.max(nonblank_position).over(transcript_window),
        "is_inline": F.min_by("of.is_inline", nonblank_position).over(
            transcript_window
        ),
    }
    ranked = summaries.withColumn(
        "place", F.row_number().over(ordered_window)
    ).withColumns(transcript_columns)
    fences = F.when(F.col("is_inline"), F.col("of.inline_fences")).otherwise(
        F.col("of.fences")
    )
    cumulative_fences = F.sum(fences).over(ordered_window)
    context_columns = {
        "is_first": position == F.col("first"),
        "is_last": position == F.col("last"),
        "after_text": F.lag("of.ends_in_text", 1, False).over(ordered_window),
        "fence_open": (cumulative_fences - fences) % 2 == 1,
        "fence_follows": F.sum(fences).over(transcript_window) > cumulative_fences,
    }
    contexts = ranked.where(
        position.between(F.col("first"), F.col("last"))
    ).withColumns(context_columns)
    page_input = F.struct("transcript", "is_inline", *context_columns).alias("sheet")
    joined = texts.select("number", "transcript").join(contexts, "number")
    page_inputs = materialize(joined.select("key", "number", "place", page_input))
    markers = F.posexplode(
        _apply_arrow_udf(
            partial(_count_page_markers, model), _MARKER_COUNTS_TYPE, "sheet"
        )
    )
    marker_counts = materialize(
        page_inputs.select("key", "place", markers)
        .groupBy("key", "col.style", "col.name")
        .agg(
            F.min(F.struct("place", "pos")).alias("since"),
            F.sum("col.uses").alias("uses"),
        )
        .groupBy("key")
        .agg(_collect_sorted("since", "style", "name", "uses").alias("census"))
    )
    return lookup(page_inputs, marker_counts, ["key"], ["number"], "left")


def _split_pages_into_turns(
    pages_with_context: DataFrame, model: TranscriptModel
) -> DataFrame:
    """Split each page into turns starting on it (``opened``) and any preceding lines (``lead``)."""
    matrix = _apply_arrow_udf(
        partial(_compute_page_transitions, model),
        pa.list_(pa.float64()),
        "sheet",
        "census",
    )
    boundary_states = materialize(
        pages_with_context.withColumn("matrices", matrix)
        .groupBy("key")
        .agg(_collect_sorted("place", "number", "matrices").alias("pages"))
        .select(
            F.inline(
                _apply_arrow_udf(
                    partial(_decode_boundary_states, model),
                    _BOUNDARY_STATES_TYPE,
                    "pages",
                )
            )
        )
    )
    split_column = _apply_arrow_udf(
        partial(_split_page, model),
        _PAGE_SPLIT_TYPE,
        "sheet",
        "census",
        "cast",
        "before",
        "last",
    )
    split_pages = pages_with_context.join(boundary_states, "number").withColumn(
        "of", split_column
    )
    return materialize(split_pages.select("key", "number", "place", "of.*"))


def _merge_cross_page_turns(split_pages: DataFrame) -> DataFrame:
    """Append continuation lines to the page where their turn started, then render each page."""
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turn_start_page = F.when(F.size("opened") > 0, F.col("number")).alias("opener")
    start_pages = split_pages.select("key", "place", "number", turn_start_page).select(
        "number",
        F.last("opener", ignorenulls=True).over(preceding_window).alias("owner"),
    )
    continuations = (
        split_pages.dropna(subset="lead")
        .join(start_pages, "number")
        .groupBy(F.col("owner").alias("number"))
    )
    joined = split_pages.join(
        continuations.agg(_collect_sorted("place", "lead").alias("leads")),
        "number",
        "left",
    )
    rendered = _apply_arrow_udf(_render_page, PARSED_TRANSCRIPT_TYPE, "opened", "leads")
    return joined.withColumn("of", rendered).select("number", "of.*")


def _collect_sorted(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))


def _apply_arrow_udf(func: Callable, return_type: pa.DataType, *columns: str) -> Column:
    """Apply ``func`` to each row in an Arrow UDF, passing ``columns`` as keyword arguments."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([func(**row) for row in batch.to_pylist()], return_type)

    return F.arrow_udf(process_batches, from_arrow_type(return_type))(
        F.struct(*columns)
    )


def _summarize_page(transcript: str) -> tuple[bool, bool, bool, int, int]:
    plain_lines = split_lines(transcript, False)
    inline_lines = split_lines(transcript, True)
    fence_counts = sum(map(is_fence, plain_lines)), sum(map(is_fence, inline_lines))
    return (
        bool(transcript.strip()),
        bool(plain_lines[-1].strip()),
        uses_inline_template(transcript),
        *fence_counts,
    )


def _split_page_lines(sheet: dict) -> tuple[list[str], PageContext]:
    text = sheet["transcript"]
    is_inline = sheet["is_inline"]
    text = text.lstrip() if sheet["is_first"] else text
    text = (
        strip_transcript_end(text, is_inline)
        if sheet["is_last"]
        else text.removesuffix("\r")
    )
    return split_lines(text, is_inline), PageContext(
        *map(sheet.get, PageContext._fields)
    )


def _count_page_markers(
    model: TranscriptModel, sheet: dict
) -> list[tuple[int, str, int]]:
    marker_counts = count_markers(find_markers(*_split_page_lines(sheet)), model.names)
    return [(*marker, count) for marker, count in marker_counts.items()]


def _parse_page(
    model: TranscriptModel, sheet: dict, census: list[dict] | None
) -> Transcript:
    lines, context = _split_page_lines(sheet)
    marker_counts = {
        (marker["style"], marker["name"]): marker["uses"] for marker in census or ()
    }
    return Transcript(lines, model.names, context, marker_counts)


def _compute_page_transitions(
    model: TranscriptModel, sheet: dict, census: list[dict] | None
) -> np.ndarray:
    """Return flattened best log probabilities by role assignment, entry state and final state."""
    first_emission, *emissions = np.stack(
        model.evidence(_parse_page(model, sheet, census)), axis=1
    )[:, :, None]
    best_scores = model.transitions + first_emission
    for emission in emissions:
        best_scores = (best_scores[..., None] + model.transitions[:-1]).max(
            axis=2
        ) + emission
    return best_scores.ravel()


def _decode_boundary_states(
    model: TranscriptModel, pages: list[dict]
) -> list[tuple[int, int, int, int]]:
    """Return (row id, role assignment, entry state, final state) per page on the Viterbi path."""
    shape = (-1, *model.transitions.shape)
    backpointers = []
    best_scores = np.reshape(pages[0]["matrices"], shape)[:, -1]
    for page in pages[1:]:
        path_scores = (
            best_scores[..., None] + np.reshape(page["matrices"], shape)[:, :-1]
        )
        backpointers.append(path_scores.argmax(axis=1))
        best_scores = path_scores.max(axis=1)
    role_assignment, final_state = divmod(
        int(best_scores.argmax()), best_scores.shape[1]
    )
    final_states = [final_state]
    for pointers in reversed(backpointers):
        final_states.append(int(pointers[role_assignment, final_states[-1]]))
    final_states.reverse()
    return [
        (page["number"], role_assignment, *states)
        for page, *states in zip(pages, [-1, *final_states], final_states)
    ]


def _split_page(
    model: TranscriptModel,
    sheet: dict,
    census: list | None,
    cast: int,
    before: int,
    last: int,
) -> tuple[str | None, list[tuple[str, str]]]:
    page = _parse_page(model, sheet, census)
    states = model.likeliest_states(model.evidence(page)[cast], before, last)
    first_turn_start = next(
        (i for i, state in enumerate(states) if state % 2 == 0), len(states)
    )
    return (
        "\n".join(page.lines[:first_turn_start]) if first_turn_start else None
    ), model.raw_turns(page, states)


def _render_page(opened: list[dict], leads: list[dict] | None) -> dict:
    if leads:
        opened[-1]["raw"] = "\n".join(
            [opened[-1]["raw"], *(page["lead"] for page in leads)]
        )
    return render_chatml(
        (turn["role"], strip_turn_content(turn["raw"])) for turn in opened
    )
