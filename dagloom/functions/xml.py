"""XML escaping for arbitrary text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, when

# Characters that are not allowed in an XML 1.0 document.
_INVALID_XML_CHARS = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
# Escape ampersands first. Tabs and line breaks are escaped because parsers normalize them to spaces in attributes.
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
_SAFE_TEXT_PATTERN = r"\A[\w .-]*+\z"


def escape_attribute(text: Column) -> Column:
    """Escape ``text`` for use in a double-quoted attribute, removing characters that are invalid in XML."""
    escaped = regexp_replace(text, _INVALID_XML_CHARS, "")
    for character, entity in _ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return when(text.rlike(_SAFE_TEXT_PATTERN), text).otherwise(escaped)
