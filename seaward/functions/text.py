"""Text expressions: Unicode-aware stripping, reply clean-up and the hub keyword scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace when stripping text: ASCII whitespace, the
# information separators U+001C-U+001F, U+0085, the no-break space, and the Unicode
# space separators, line and paragraph separators.
WHITESPACE_CHARS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_WS = WHITESPACE_CHARS
WHITESPACE_CLASS = f"[{_WS}]"

# Zero-width characters that are invisible but not whitespace.
ZERO_WIDTH_CHARS = r"\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}"
_ZERO_WIDTH = ZERO_WIDTH_CHARS

# Characters stripped from both ends of a model reply after the whitespace: the
# backtick and the letters of a lower-case "json" code-fence tag, as a set.
REPLY_FENCE_CHARS = "`json"


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def clean_reply(reply: Column) -> Column:
    """Strip whitespace, then any of the fence characters from both ends, then
    whitespace again.  A set rather than a prefix: an upper-case ``JSON`` tag stays."""
    fence = "[" + REPLY_FENCE_CHARS + "]"
    return strip_ws(F.regexp_replace(strip_ws(reply), f"^{fence}+|{fence}+$", ""))


def normalize_form(text: Column) -> Column:
    """Trim Unicode whitespace and zero-width characters from both ends, collapse inner
    whitespace to one space and lower-case: the key for matching off-form values to
    canonical ones."""
    invisible = f"[{_WS}{_ZERO_WIDTH}]"
    trimmed = F.regexp_replace(text, f"^{invisible}+|{invisible}+$", "")
    collapsed = F.regexp_replace(trimmed, f"{WHITESPACE_CLASS}+", " ")
    return F.lower(collapsed)


def keyword_hub(text: Column, hubs: Sequence[str]) -> Column:
    """The first hub of ``hubs`` (list order decides) whose lower-case form occurs in the
    lower-cased text; ``'Unknown'`` when none does."""
    lowered = F.lower(text)
    found = [F.when(F.contains(lowered, F.lit(h.lower())), F.lit(h)) for h in hubs]
    return F.coalesce(*found, F.lit("Unknown"))


def render(value: Column) -> Column:
    """Text for a template slot: null becomes the empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))
