"""Java regular expressions for extracting lineage from notebook source code.

The ``U`` flag makes whitespace and case matching Unicode-aware.
"""

# Java lookbehind counts UTF-16 code units, and a single letter can occupy two.
_WORD_CHAR = r"[\p{L}\p{N}_]"
_WORD_CHAR_LOOKBEHIND = rf"{_WORD_CHAR}{{1,2}}"

# Declarations. Group 1 is the name and group 2 the value.
WIDGET = r'(?iU)dbutils\.widgets\.text\("([^"]+)",\s*"([^"]+)"\)'
CONF = r"""(?iU)spark\.conf\.set\("([^"]*var[^"]*)",\s*f'([^']*)'"""
ASSIGNMENT = r"(?U)([^\s=]++)\s*+=\s*([^;\n]+)"
PLACEHOLDER = r"\{([^}]*)\}"

# Group 1 is the assignment text, or empty if the matched span has none. The pattern scans to each
# equals sign and backtracks to the preceding name, which is faster than trying a match at every word.
NEXT_ASSIGNMENT = rf"(?U)[^=]*+\z|[^=]*(?<!{_WORD_CHAR_LOOKBEHIND})({_WORD_CHAR}++\s*+=\s*[^;\n]+)|[^=]*+="

# Scripts are split into blocks at cell markers and at lines that start with a SQL comment.
CELL_MARKER = "# COMMAND ----------"
SQL_COMMENT_START = "\n--"

# Read patterns by reference kind. Group 1 is the candidate table name or file source.
READ_PATTERNS = {
    "from": r"(?iU)FROM\s+([^\s;]+)",
    "join": r"(?iU)JOIN\s+([^\s;]+)",
    "table_call": r"""(?iU)spark\.table\s*\(\s*f?['"]([^'"]+)['"]\s*\)""",
}

# Substrings that identify a token as a direct file read.
PATH_MARKERS = ("parquet.", "delta.")

# Strict read patterns. Python imports match with an empty token, so the search resumes after them.
_IMPORT_LINE = rf"^[ \t]*+FROM\s+[^\s;]++(?=[ \t]+(?-i:import)(?!{_WORD_CHAR}))"
STRICT_READ_PATTERNS = {
    "from": rf"(?imdU){_IMPORT_LINE}|FROM(?<!{_WORD_CHAR_LOOKBEHIND}FROM)\s+([^\s;]+)",
    "join": rf"(?iU)JOIN(?<!{_WORD_CHAR_LOOKBEHIND}JOIN)\s+([^\s;]+)",
}
TRAILING_PUNCTUATION = "),'\""

# Stripped from assignment values, in this order.
TRAILING_SPACE = r"(?U)(?<!\s)\s++\z"
OUTER_QUOTES = r"""\Af?['"]|['"]\z"""

# A line containing only a Python or SQL comment. Only line feeds count as line terminators.
COMMENT_LINE = r"(?md)^[ \t]*+(?:--|# MAGIC --|#(?! MAGIC| COMMAND)).*"

# A well-formed file read. Group 1 is the path.
FILE_READ = r"\A(?:parquet|delta)\.`([^`]+)`\z"
