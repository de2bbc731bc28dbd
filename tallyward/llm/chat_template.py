"""The chat template, ``<turn><role>ROLE</role>TEXT</turn>`` and a line break, and reading it back.

Inside a role or a text, a ``<`` that would begin one of these tags, in any case, or a special token such as
``<|endoftext|>`` gets a backslash after it, also if it has some there already. Taking one away restores the original,
and all other text is left as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<turn><role>"
ROLE_END = "</role>"
TURN_END = "</turn>\n"

_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:/?(?i:turn|role)>|\|))"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_CONTROL_TOKEN_LOOKAHEAD}", r"<\\")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_CONTROL_TOKEN_LOOKAHEAD}", "<")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        escaped(role),
        F.lit(ROLE_END),
        escaped(text),
        F.lit(TURN_END),
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text into an array of turns, each with its unescaped ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, ROLE_END, 1), F.lit(len(TURN_START) + 1)
        )
        return F.struct(
            unescape_text(role).alias("role"),
            unescape_text(F.substring_index(turn, ROLE_END, -1)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted_text, TURN_END), ""), parse_turn
    )


def extract_span_texts(formatted_text: Column, spans: Column) -> Column:
    """Return the unescaped text of each span in ``spans``."""
    return F.transform(
        spans,
        lambda span: unescape_text(
            formatted_text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )
