"""Chat template rendering and parsing, with round-trip validation of every rendered turn.

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" content "<|im_end|>\\n"

Roles and content must not contain control tokens (any ``<|name|>``), and roles must not contain
newlines. In both, ``&#60;``, ``&#10;`` and ``&#38;`` are the escapes for ``<``, newline and ``&``.
"""

import re
from typing import NamedTuple

OPENER, CLOSER = "<|im_start|>", "<|im_end|>\n"

_CONTROL_TOKEN_PATTERN = re.compile(r"<(?=\|\w+\|>)")
_ESCAPE_PATTERN = re.compile(r"&#(60|10|38);")


class Turn(NamedTuple):
    role: str
    text: str


class ChatSyntaxError(ValueError):
    """Raised when text does not follow the chat template grammar."""


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)


def parse(formatted: str) -> list[Turn]:
    """Parse a formatted conversation into turns, left to right without backtracking."""
    turns, position = [], 0
    while position < len(formatted):
        if not formatted.startswith(OPENER, position):
            raise ChatSyntaxError(f"no turn starts at character {position}")
        position += len(OPENER)
        token_match = _CONTROL_TOKEN_PATTERN.search(formatted, position)
        if token_match is None or not formatted.startswith(CLOSER, token_match.start()):
            raise ChatSyntaxError(f"the turn at character {position} is not closed")
        role, newline, text = formatted[position : token_match.start()].partition("\n")
        if not newline:
            raise ChatSyntaxError(f"the turn at character {position} has no role")
        turns.append(Turn(unescape(role), unescape(text)))
        position = token_match.start() + len(CLOSER)
    return turns


def render_turn(turn: Turn) -> tuple[str, int, int]:
    """Return the formatted turn and the start and end offsets of its content.

    Tries no escaping first, then progressively stricter escaping until the turn round-trips through
    the parser, so safe content is never altered. A turn that parses on its own also parses in a
    sequence, because the parser does not look past its closing token.
    """
    for escape_fn in (
        _escape_nothing,
        _escape_delimiters,
        _escape_delimiters_and_entities,
    ):
        role, text = escape_fn(turn)
        formatted = f"{OPENER}{role}\n{text}{CLOSER}"
        if _is_round_trip_safe(formatted, turn):
            end = len(formatted) - len(CLOSER)
            return formatted, end - len(text), end
    raise ChatSyntaxError("no escaping lets the turn be read back")


def _is_round_trip_safe(formatted: str, turn: Turn) -> bool:
    try:
        return parse(formatted) == [turn]
    except ChatSyntaxError:
        return False


def _escape_nothing(turn: Turn) -> Turn:
    return turn


def _escape_delimiters(turn: Turn) -> Turn:
    role, text = (_CONTROL_TOKEN_PATTERN.sub("&#60;", field) for field in turn)
    return Turn(role.replace("\n", "&#10;"), text)


def _escape_delimiters_and_entities(turn: Turn) -> Turn:
    return _escape_delimiters(
        Turn(*(_ESCAPE_PATTERN.sub(r"&#38;#\1;", field) for field in turn))
    )
