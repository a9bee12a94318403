"""Chat template: turn markers, attachment placeholders and control string escaping.

Control strings in message text are escaped by replacing their first character with an entity, as in
``&lt;/s>``. This guarantees that every control string in a formatted conversation comes from the
template. `unescape` restores the original text exactly.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Opening and closing turn markers by role. Other roles embed their name in the opening marker.
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_ROLE = "[ROLE]"
_END_OF_ROLE = "[/ROLE]"
_END_OF_TURN = "[/TURN]"

PLACEHOLDERS = {kind: f"<|{kind}|>" for kind in ("image", "audio", "document", "other")}

_TURN_MARKERS = (
    *itertools.chain(*_ROLE_MARKERS.values()),
    _ROLE,
    _END_OF_ROLE,
    _END_OF_TURN,
)
CONTROL_STRINGS = (*_TURN_MARKERS, *PLACEHOLDERS.values())

_CHAR_TO_ENTITY = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}
_ENTITY_TO_CHAR = {entity: character for character, entity in _CHAR_TO_ENTITY.items()}
_MARKER_TO_ROLE = {opening: role for role, (opening, _) in _ROLE_MARKERS.items()}


def _compile_alternation(strings) -> re.Pattern:
    return re.compile(f"({'|'.join(map(re.escape, strings))})")


_ESCAPE_PATTERN = _compile_alternation([*CONTROL_STRINGS, *_ENTITY_TO_CHAR])
_ENTITY_PATTERN = _compile_alternation(_ENTITY_TO_CHAR)
_TURN_MARKER_PATTERN = _compile_alternation(_TURN_MARKERS)


def escape(text: str) -> str:
    """Escape control strings and any literal escape entities in the text."""
    return _ESCAPE_PATTERN.sub(
        lambda match: _CHAR_TO_ENTITY[match[0][0]] + match[0][1:], text
    )


def unescape(text: str) -> str:
    """Reverse `escape` and return the original text."""
    return _ENTITY_PATTERN.sub(lambda match: _ENTITY_TO_CHAR[match[0]], text)


def get_role_markers(role: str) -> tuple[str, str]:
    """Return the opening and closing turn markers for a role."""
    return _ROLE_MARKERS.get(role) or (
        f"{_ROLE}{escape(role)}{_END_OF_ROLE}",
        _END_OF_TURN,
    )


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn in a formatted conversation."""
    pieces = _TURN_MARKER_PATTERN.split(formatted_text)
    for before, marker, after in zip(pieces[0::2], pieces[1::2], pieces[2::2]):
        if marker in _MARKER_TO_ROLE:
            yield _MARKER_TO_ROLE[marker], unescape(after)
        elif marker == _END_OF_ROLE:
            yield unescape(before), unescape(after)


@dataclass(frozen=True)
class TokenCosts:
    """Settings that determine how many tokens the model expands a placeholder to.

    Attributes:
        unknown: Fallback token count for a part with a missing type, or a missing or invalid size.
    """

    patch_pixels: int = 28
    per_second: float = 25.0
    per_page: int = 800
    unknown: int = 256


class Attachment(NamedTuple):
    """The placeholder offset and metadata of a non-text message part."""

    offset: int
    kind: str
    uri: str | None
    n_tokens: int


class MessageFlattener:
    """Flattens the typed parts of a message, in order, into escaped text and placeholders.

    Attributes:
        content: The escaped text, with a placeholder for each non-text part.
        plain: The escaped text without placeholders, used to count text tokens.
        attachments: One entry per placeholder, with its offset in ``content``.
    """

    def __init__(self, parts: list[dict | None], costs: TokenCosts) -> None:
        self._costs, self._pending = costs, []
        self.content = ""
        self.plain = ""
        self.attachments = []
        visitors = {
            "text": self._visit_text,
            "image": self._visit_image,
            "audio": self._visit_audio,
            "document": self._visit_document,
        }
        for part in filter(None, parts):
            visitors.get(part.get("type"), self._visit_other)(part)
        self._flush()

    def _visit_text(self, part: dict) -> None:
        self._pending.append(part.get("text") or "")

    def _visit_image(self, part: dict) -> None:
        patches = (
            _size(part, dim) / self._costs.patch_pixels for dim in ("width", "height")
        )
        self._attach("image", part, math.prod(map(math.ceil, patches)))

    def _visit_audio(self, part: dict) -> None:
        self._attach(
            "audio", part, math.ceil(_size(part, "seconds") * self._costs.per_second)
        )

    def _visit_document(self, part: dict) -> None:
        self._attach(
            "document", part, math.ceil(_size(part, "pages") * self._costs.per_page)
        )

    def _visit_other(self, part: dict) -> None:
        self._attach("other", part, 0)

    def _attach(self, kind: str, part: dict, n_tokens: int) -> None:
        self._flush()
        n_tokens = n_tokens or self._costs.unknown
        self.attachments.append(
            Attachment(len(self.content), kind, part.get("uri"), n_tokens)
        )
        self.content += PLACEHOLDERS[kind]
        self.plain += " "

    def _flush(self) -> None:
        # Escape adjacent text parts together, since a control string may span several parts.
        text = escape("".join(self._pending))
        self.content, self.plain, self._pending = (
            self.content + text,
            self.plain + text,
            [],
        )


def _size(part: dict, field: str) -> float:
    value = part.get(field) or 0
    return value if 0 < value < 1 << 31 else 0
