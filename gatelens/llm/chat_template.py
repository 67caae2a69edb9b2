"""A chat template with bracket markers whose output can be parsed back losslessly.

Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of
any marker, so content can never open or close a turn.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

# A (role, text) pair.
Turn = tuple[str, str]

# The conversation start marker, the delimiters for each standard role, and the delimiters for custom roles.
BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
MARKERS = (
    BOS_TOKEN,
    *(marker for delimiters in ROLE_DELIMITERS.values() for marker in delimiters),
    *CUSTOM_ROLE_DELIMITERS,
)

_MARKER_PATTERN = re.compile("(" + "|".join(map(re.escape, MARKERS)) + ")")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_DELIMITERS = {delimiters: role for role, delimiters in ROLE_DELIMITERS.items()}


def escape(text: str) -> str:
    """Escape ``text`` so that it contains no markers."""
    return _MARKER_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render(turns: Sequence[Turn]) -> str:
    """Render a conversation as a single string."""
    parts = [BOS_TOKEN]
    for role, text in turns:
        opening, closing = ROLE_DELIMITERS.get(role) or (
            CUSTOM_ROLE_DELIMITERS[0] + escape(role) + CUSTOM_ROLE_DELIMITERS[1],
            CUSTOM_ROLE_DELIMITERS[2],
        )
        parts += [opening, escape(text), closing]
    return "".join(parts)


def parse(formatted: str) -> list[Turn]:
    """Parse the output of :func:`render` back into turns. Raises ``ValueError`` for any other string."""
    segments = _MARKER_PATTERN.split(formatted)
    turns = []
    index = 3
    while index < len(segments):
        if role := _ROLE_BY_DELIMITERS.get(tuple(segments[index : index + 3 : 2])):
            turns.append((role, unescape(segments[index + 1])))
        elif tuple(segments[index : index + 5 : 2]) == CUSTOM_ROLE_DELIMITERS:
            turns.append((unescape(segments[index + 1]), unescape(segments[index + 3])))
            index += 2
        index += 4
    if render(turns) != formatted:
        raise ValueError("not a rendered conversation")
    return turns
