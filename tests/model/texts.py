"""Reference script parser that scans character by character, without regular expressions."""

from __future__ import annotations

import base64
import string

QUOTES = "'\""
BLANKS = " \t"
CELL_MARKER = "# COMMAND " + "-" * 10
BASE64_DIGITS = set(string.ascii_letters + string.digits + "+/")


def is_word(character):
    return character.isalnum() or character == "_"


class NoMatch(Exception):
    pass


class Cursor:
    def __init__(self, text, offset):
        self.text, self.at = text, offset

    def expect(self, *literals):
        for literal in literals:
            if self.text[self.at : self.at + len(literal)].lower() == literal:
                self.at += len(literal)
                return
        raise NoMatch

    def run(self, predicate, at_least=0):
        start = self.at
        while self.at < len(self.text) and predicate(self.text[self.at]):
            self.at += 1
        if self.at - start < at_least:
            raise NoMatch
        return self.text[start : self.at]

    def quoted(self, quotes, at_least=1):
        self.expect(*quotes)
        content = self.run(lambda character: character not in quotes, at_least)
        self.expect(*quotes)
        return content


def find_matches(text, prefix, parse):
    """Apply ``parse`` to the text after each ``prefix`` and return the non-overlapping matches, left to right."""
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    matches = []
    offset = 0
    while (start := lowered.find(prefix, offset)) >= 0:
        cursor = Cursor(text, start + len(prefix))
        try:
            matches.append(parse(cursor))
            offset = cursor.at
        except NoMatch:
            offset = start + 1
    return matches


def widgets(text):
    def parse_widget(cursor):
        name = cursor.quoted('"')
        cursor.expect(",")
        cursor.run(str.isspace)
        value = cursor.quoted('"')
        cursor.expect(")")
        return "widget", name, value

    return find_matches(text, "dbutils.widgets.text(", parse_widget)


def confs(text):
    def parse_conf(cursor):
        name = cursor.quoted('"')
        if "var" not in name.lower():
            raise NoMatch
        cursor.expect(",")
        cursor.run(str.isspace)
        cursor.expect("f")
        return "conf", name, cursor.quoted("'", at_least=0)

    return find_matches(text, "spark.conf.set(", parse_conf)


def declarations(text):
    return widgets(text) + confs(text)


def assignments(text):
    first_values, cursor = {}, Cursor(text, 0)
    while cursor.run(lambda character: not is_word(character)) is not None and (
        name := cursor.run(is_word)
    ):
        cursor.run(str.isspace)
        if not text.startswith("=", cursor.at):
            continue
        cursor.at += 1
        whitespace = cursor.run(str.isspace)
        value = cursor.run(lambda character: character not in ";\n").rstrip()
        if value or whitespace.strip("\n"):
            value = value[1:] if value[:2] in ("f'", 'f"') else value
            value = value[1:] if value[:1] in tuple(QUOTES) else value
            first_values.setdefault(
                name, value[:-1] if value[-1:] in tuple(QUOTES) else value
            )
    return [("assignment", name, value) for name, value in first_values.items()]


def split_on_placeholders(template):
    """Return the ``(preceding text, placeholder name)`` pairs and the text after the last placeholder."""
    pairs = []
    while "}" in (parts := template.partition("{"))[2]:
        name, _, template = parts[2].partition("}")
        pairs.append((parts[0], name))
    return pairs, template


def extract_placeholders(template):
    return [name for _, name in split_on_placeholders(template)[0]]


def find_required_assignments(declared, assigned):
    latest = {name: (kind, name, value) for kind, name, value in declared}
    required = []
    while True:
        referenced = {
            name
            for _, _, value in declared + required
            for name in extract_placeholders(value)
        } - set(latest)
        next_required = [entry for entry in assigned if entry[1] in referenced]
        if next_required == required:
            return [*latest.values(), *required]
        required = next_required


def resolve_parameters(parameters):
    templates = {name: value for _, name, value in parameters}
    results = {}

    def is_ready(name):
        return name not in results and all(
            ref in results or ref not in templates
            for ref in extract_placeholders(templates[name])
        )

    while ready := list(filter(is_ready, templates)):
        for name in ready:
            pairs, suffix = split_on_placeholders(templates[name])
            parts = [
                (prefix, *results.get(ref, ("{%s}" % ref, "unresolved")))
                for prefix, ref in pairs
            ]
            status = "ok" if all(part[2] == "ok" for part in parts) else "unresolved"
            results[name] = (
                "".join(prefix + text for prefix, text, _ in parts) + suffix,
                status,
            )
    return [(name, *results.get(name, (None, "circular"))) for name in templates]


def variables(text, overrides=()):
    return resolve_parameters(
        find_required_assignments(
            declarations(text) + list(overrides), assignments(text)
        )
    )


def blocks(text):
    return [block for cell in text.split(CELL_MARKER) for block in cell.split("\n--")]


def extract_keyword_tokens(block, keyword, clean=False):
    def parse_token(cursor):
        preceding = block[: cursor.at - len(keyword)]
        if clean and preceding and is_word(preceding[-1]):
            raise NoMatch
        cursor.run(str.isspace, at_least=1)
        token = cursor.run(
            lambda character: not character.isspace() and character != ";", at_least=1
        )
        if not clean:
            return token
        lookahead = Cursor(block, cursor.at)
        starts_line = not preceding.rpartition("\n")[2].strip(BLANKS)
        if (
            keyword == "from"
            and starts_line
            and lookahead.run(BLANKS.__contains__)
            and lookahead.run(is_word) == "import"
        ):
            return ""
        return token.rstrip(")," + QUOTES)

    return [token for token in find_matches(block, keyword, parse_token) if token]


def extract_table_calls(block):
    def parse_table_call(cursor):
        cursor.run(str.isspace)
        cursor.expect("(")
        cursor.run(str.isspace)
        cursor.expect("f", "")
        token = cursor.quoted(QUOTES)
        cursor.run(str.isspace)
        cursor.expect(")")
        return token

    return find_matches(block, "spark.table", parse_table_call)


def all_references(text, clean=False):
    """Return ``(block_no, kind, token)`` for every match, including duplicates."""
    return [
        (block_no, kind, token)
        for block_no, block in enumerate(blocks(text))
        for kind in ("from", "join", "table_call")
        for token in (
            extract_table_calls(block)
            if kind == "table_call"
            else extract_keyword_tokens(block, kind, clean)
        )
    ]


def expand_placeholders(token, resolved, sql_style=True):
    bindings = [(name, value) for name, value, _ in resolved if value is not None]
    replacements = [
        (pattern % name, value)
        for name, value in bindings
        for pattern in (("${%s}", "{%s}") if name.startswith("var.") else ("{%s}",))
    ]
    if sql_style:
        replacements += [("${var.%s}" % name, value) for name, value in bindings]
    for old, new in replacements:
        token = new.join(token.split(old))
    return token


def expanded_references(text, clean=False, sql_style=True, overrides=()):
    resolved = variables(text, overrides)
    return [
        (*ref, expand_placeholders(ref[2], resolved, sql_style))
        for ref in sorted(set(all_references(text, clean)))
    ]


def is_file_source(token):
    return "parquet." in token or "delta." in token


def strip_comments(text):
    def is_comment(line):
        is_python_comment = line.startswith("#") and not line.startswith(
            ("# MAGIC", "# COMMAND")
        )
        return is_python_comment or line.startswith(("--", "# MAGIC --"))

    return "\n".join(
        "" if is_comment(line.lstrip(BLANKS)) else line for line in text.split("\n")
    )


def decode(content):
    """Decode the base64 payload of a non-deletion export and return ``(source, error)``."""
    if content is None:
        return None, "missing"
    payload = "".join(character for character in content if character not in " \t\r\n")
    unpadded = payload.removesuffix("=").removesuffix("=")
    if len(payload) % 4 or not set(unpadded) <= BASE64_DIGITS:
        return None, "base64"
    try:
        return base64.b64decode(payload).decode(), None
    except UnicodeDecodeError:
        return None, "utf8"
