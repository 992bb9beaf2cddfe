"""Chat template turn markers, and escaping that prevents marker injection from message text."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlens.llm.support.expressions import bind_once

PLACEHOLDER = "<|%s_%d|>"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format where a turn is ``turn_start``, role, ``role_end``, content and ``turn_end``.

    ``control_strings`` must not appear in a role or text. They cover the template's own markers
    and placeholders, and the special tokens of common tokenizers. Escaping inserts a backslash
    after the first character of a control string, or one more if it is already escaped. This is
    reversible and leaves all other text unchanged.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>\n"
    control_strings: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.role_end, self.turn_end, PLACEHOLDER)
        if not all(marker.startswith(self.control_strings) for marker in markers):
            raise ValueError(
                "Every marker and placeholder must start with a control string"
            )
        reserved = {"\\", "\n", *(string[:1] for string in self.control_strings)}
        if any(
            len(string) < 2 or reserved & set(string[1:])
            for string in self.control_strings
        ):
            raise ValueError(
                "Control strings need two characters and must not nest or overlap"
            )

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return F.regexp_replace(text, self._openers(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        return F.regexp_replace(text, rf"{self._openers()}\\", "$1")

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into one unescaped (role, text) struct per turn."""

        def parse_turn(turn: Column) -> Column:
            parts = F.split(
                F.substr(turn, F.lit(len(self.turn_start) + 1)),
                _quote_regex(self.role_end),
            )
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        turns = F.split(formatted, _quote_regex(self.turn_end))
        return bind_once(
            turns, lambda arr: F.transform(F.slice(arr, 1, F.size(arr) - 1), parse_turn)
        )

    def _openers(self) -> str:
        """Build a regex that captures the first character of a control string, escaped or not."""
        patterns = (
            rf"{_quote_regex(s[0])}(?=\\*+{_quote_regex(s[1:])})"
            for s in self.control_strings
        )
        return f"({'|'.join(patterns)})"


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
