"""Line layout classification and heuristic speaker detection for transcripts.

Many prefixes that look like speaker markers are false positives, such as ``Error:`` or
``### Step 1``. A marker identifies a speaker only if it uses the transcript's marker style and its
name maps to a role, recurs, or belongs to one of the two main participants.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from enum import IntEnum
from itertools import permutations
from typing import NamedTuple

# Common aliases for each role, most common first.
ROLE_NAMES = {
    "user": ("user", "human", "inst"),
    "assistant": ("assistant", "ai", "bot", "gpt", "model", "/inst"),
    "system": ("system", "developer"),
    "tool": ("tool", "ipython"),
}
# Section heading words that are never speaker names.
HEADINGS = (
    *(
        "caution",
        "conclusion",
        "cons",
        "error",
        "example",
        "note",
        "option",
        "pros",
        "ps",
    ),
    *(
        "source",
        "step",
        "subject",
        "summary",
        "tip",
        "title",
        "todo",
        "update",
        "warning",
    ),
)
# Maps a name to its role, or to ``None`` if it is not a speaker name.
NameRoleMap = Mapping[str, str | None]
# A transcript's marker counts by (style, name), in order of first occurrence.
MarkerCounts = Mapping[tuple[int, str], int]

_NAME_PATTERN = r"([^\W\d][\w.'-]*+(?: [\w.'-]++)*+)"
_TIME_PATTERN = r"\d\d?:\d\d(?::\d\d)?(?:\s?[AP]M)?"
# Marker styles specific to chats and chat logs. Each style captures the name as its only group.
_CHAT_STYLES = (
    rf"(?:<\|begin_of_text\|>)?<\|start_header_id\|>{_NAME_PATTERN}<\|end_header_id\|>$",
    rf"(?:<bos>)?<start_of_turn>{_NAME_PATTERN}$",
    r"(?:<s> ?)?\[(/?INST)\] ?",
    rf"<\|im_start\|>{_NAME_PATTERN}$",
    rf"<\|(?!im_end|end|eot_id){_NAME_PATTERN}\|> ?",
    rf"\[{_TIME_PATTERN}\] {_NAME_PATTERN}: ?",
    rf"\[?{_TIME_PATTERN}\]? <{_NAME_PATTERN}> ?",
    rf"\[?\d{{1,4}}[-/.]\d\d?[-/.]\d{{1,4}},? {_TIME_PATTERN}(?:\]| -) {_NAME_PATTERN}: ?",
)
# Marker styles that can appear in any text.
_PROSE_STYLES = (
    rf"#{{1,6}} {_NAME_PATTERN}(?:: ?|$)",
    rf"\*\*{_NAME_PATTERN}(?::\*\*|\*\*:) ?",
    rf"\[{_NAME_PATTERN}\](?!\():? ?",
    rf"{_NAME_PATTERN}:(?: |$)",
)
_MARKER_PATTERN = re.compile("|".join(_CHAT_STYLES + _PROSE_STYLES))
_PRIMARY_ROLES = ("user", "assistant")


class LineLayout(IntEnum):
    """Layout categories for transcript lines."""

    BLANK = 0
    PLAIN = 1
    PARAGRAPH = 2
    PARAGRAPH_WITHOUT_SPEAKERS = 3
    CODE = 4
    HEADING = 5
    ROLE_IN_OTHER_STYLE = 6
    SPEAKER = 7


class Marker(NamedTuple):
    """A candidate speaker marker at the start of a line, with its lower-cased name."""

    style: int
    name: str
    end: int
    is_phrase: bool


class PageContext(NamedTuple):
    """The context surrounding a page of lines within a larger transcript."""

    after_text: bool = False
    fence_open: bool = False
    fence_follows: bool = False


def default_name_roles(roles: Sequence[str]) -> dict[str, str | None]:
    """Return the default name-to-role mapping used before training."""
    name_roles = {name: role for role in roles for name in ROLE_NAMES.get(role, [role])}
    return name_roles | dict.fromkeys(HEADINGS)


def find_markers(
    lines: Sequence[str], context: PageContext = PageContext()
) -> list[Marker | None]:
    """Return each line's marker, or ``None`` if it has none or is in a fenced code block."""

    def parse_marker(line: str) -> Marker | None:
        if match := _MARKER_PATTERN.match(line):
            name = match[match.lastindex].lower()
            words = match[match.lastindex].split()
            is_phrase = words[-1].isdigit() and words[0].lower() in HEADINGS
            is_phrase |= len(words) > 2 and words[-1].islower()
            return Marker(match.lastindex - 1, name, match.end(), is_phrase)
        return None

    code_mask = _code_block_mask(lines, context)
    return [
        None if in_code else parse_marker(line)
        for line, in_code in zip(lines, code_mask)
    ]


def count_markers(markers: Sequence[Marker | None], names: NameRoleMap) -> MarkerCounts:
    """Count candidate speaker markers by style and name."""
    candidates = (
        m for m in markers if m and not m.is_phrase and names.get(m.name, True)
    )
    return Counter((m.style, m.name) for m in candidates)


def is_fence(line: str) -> bool:
    """Return whether a line opens or closes a fenced code block."""
    return line.count("```") % 2 == 1


class Transcript:
    """A transcript's ``lines``, with their ``layouts`` and any detected ``speakers``.

    Speakers with no known role are mapped to the unassigned roles. Each entry in ``casts`` is one
    possible assignment and lists the resulting role, if any, for each line. To analyse a page as
    part of a larger transcript, pass its ``context`` and the full transcript's ``marker_counts``.
    """

    def __init__(
        self,
        lines: Sequence[str],
        names: NameRoleMap,
        context: PageContext = PageContext(),
        marker_counts: MarkerCounts | None = None,
    ) -> None:
        markers = find_markers(lines, context)
        marker_counts = (
            count_markers(markers, names) if marker_counts is None else marker_counts
        )
        style = _detect_marker_style(marker_counts, names)
        turn_counts = Counter(
            {
                name: n
                for (style_id, name), n in marker_counts.items()
                if style_id == style
            }
        )
        roles = _resolve_named_roles(turn_counts, names)
        unassigned = [role for role in _PRIMARY_ROLES if role not in roles.values()]
        unknown_speakers, participants = _find_unknown_speakers(
            turn_counts, roles, len(unassigned), style < len(_CHAT_STYLES)
        )
        speaker_names = {*roles, *unknown_speakers}

        def classify_line(
            line: str, prev_line: str, marker: Marker | None, in_code: bool
        ) -> LineLayout:
            if marker and marker.style == style and marker.name in speaker_names:
                return LineLayout.SPEAKER
            if marker:
                is_quoted = marker.style != style and names.get(marker.name)
                return (
                    LineLayout.ROLE_IN_OTHER_STYLE if is_quoted else LineLayout.HEADING
                )
            if in_code or not line.strip():
                return LineLayout.CODE if in_code else LineLayout.BLANK
            if prev_line.strip():
                return LineLayout.PLAIN
            return (
                LineLayout.PARAGRAPH
                if speaker_names
                else LineLayout.PARAGRAPH_WITHOUT_SPEAKERS
            )

        self.lines = lines
        prev_lines = ["text" * context.after_text, *lines]
        self.layouts = list(
            map(
                classify_line,
                lines,
                prev_lines,
                markers,
                _code_block_mask(lines, context),
            )
        )
        self.speakers = [
            m if layout == LineLayout.SPEAKER else None
            for m, layout in zip(markers, self.layouts)
        ]
        role_maps = (
            roles | dict(zip(participants, order))
            for order in permutations(unassigned, len(participants))
        )
        self.casts = [
            [m and role_map.get(m.name) for m in self.speakers]
            for role_map in role_maps
        ]


def _detect_marker_style(marker_counts: MarkerCounts, names: NameRoleMap) -> int:
    """Return the first marker's style if it clearly marks a speaker, else the most common style."""
    first_style, first_name = next(iter(marker_counts), (0, ""))
    if first_name in names or first_style < len(_CHAT_STYLES):
        return first_style
    style_counts: Counter[int] = Counter()
    for (style, _), count in marker_counts.items():
        style_counts[style] += count
    return max(style_counts, key=style_counts.get, default=0)


def _resolve_named_roles(turn_counts: Counter, names: NameRoleMap) -> dict[str, str]:
    """Map known speaker names to roles, selecting one name per role.

    Only the first speaker can take the system role under a name other than ``system``.
    """

    def sort_key(name: str) -> tuple[int, int]:
        aliases = ROLE_NAMES.get(names[name], ())
        return -turn_counts[name], (
            aliases.index(name) if name in aliases else len(aliases)
        )

    name_by_role: dict[str, str] = {}
    for name in sorted((name for name in turn_counts if name in names), key=sort_key):
        if names[name] != "system" or name in ("system", next(iter(turn_counts))):
            name_by_role.setdefault(names[name], name)
    return {name: role for role, name in name_by_role.items()}


def _find_unknown_speakers(
    turn_counts: Counter,
    roles: Mapping[str, str],
    num_unassigned: int,
    is_chat_style: bool,
) -> tuple[list[str], list[str]]:
    """Return the speakers with no known role, and the subset that takes the unassigned roles."""
    unmapped = [name for name in turn_counts if name not in roles]
    confirmed = [name for name in unmapped if is_chat_style or turn_counts[name] > 1]
    if num_unassigned < len(_PRIMARY_ROLES) or len(unmapped) < len(_PRIMARY_ROLES):
        participants = sorted(confirmed, key=turn_counts.get, reverse=True)[
            :num_unassigned
        ]
        return confirmed if is_chat_style else participants, participants
    has_preamble = (
        len(unmapped) > len(_PRIMARY_ROLES)
        and turn_counts[unmapped[0]] == 1
        and not roles
    )
    preamble = unmapped[:has_preamble]
    candidates = unmapped[has_preamble:]
    participants = sorted(candidates, key=lambda name: turn_counts[name] == 1)[
        :num_unassigned
    ]
    return [*preamble, *participants, *confirmed], participants


def _code_block_mask(lines: Sequence[str], context: PageContext) -> list[bool]:
    """Return a mask of the lines inside fenced code blocks. An unclosed fence is ignored."""
    fence_mask = [context.fence_open, *map(is_fence, lines), context.fence_follows]
    fence_indices = [index for index, has_fence in enumerate(fence_mask) if has_fence]
    code_mask = [False] * len(fence_mask)
    for opening, closing in zip(fence_indices[::2], fence_indices[1::2]):
        code_mask[opening + 1 : closing + 1] = [True] * (closing - opening)
    return code_mask[1:-1]
