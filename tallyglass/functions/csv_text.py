"""Shared grammar for parsing CSV text into records and fields.

Spark's CSV reader requires one schema for all rows, hides malformed quoting and cannot split files
with multiline fields. This parser allows a different field count per record and parses any input
unambiguously. The patterns use possessive quantifiers to avoid backtracking and stack growth,
regardless of record length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    concat,
    lit,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from tallyglass.functions.basics import built_once

BACKSLASH = "\\"
QUOTE = '"'
EITHER_ESCAPE = BACKSLASH + QUOTE

# Regex patterns for the supported line terminators.
LINE_FEED = r"\n"
LINE_FEED_OR_CRLF = r"\r?\n"
ANY_LINE_END = r"[\r\n]"

# Common separators and their names, most common first.
SEPARATOR_NAMES = {",": "comma", ";": "semicolon", "\t": "tab", "|": "bar"}


@dataclass(frozen=True)
class Dialect:
    """CSV format options.

    Attributes:
        separator: The field delimiter.
        escape: The character that escapes a quote inside a quoted field: a backslash or another
            quote. `EITHER_ESCAPE` accepts both.
        quotes_anywhere: Whether every quote opens or closes a quoted section. If false, quotes
            are special only in fields that start with one. Requires `escape=QUOTE`.
        line_end: The record terminator outside quotes: `LINE_FEED`, `LINE_FEED_OR_CRLF`, or
            `ANY_LINE_END`, which also accepts a lone carriage return.
    """

    separator: str = ","
    escape: str = BACKSLASH
    quotes_anywhere: bool = False
    line_end: str = LINE_FEED_OR_CRLF

    def __post_init__(self):
        if len(self.separator) != 1 or self.separator in '"\\\r\n':
            raise ValueError(f"{self.separator!r} cannot separate fields")
        if self.escape not in (BACKSLASH, QUOTE, EITHER_ESCAPE):
            raise ValueError("the escape must be a backslash, a double quote or both")
        if self.quotes_anywhere and self.escape != QUOTE:
            raise ValueError(
                "quotes can count anywhere only if they are escaped by doubling"
            )
        if self.line_end not in (LINE_FEED, LINE_FEED_OR_CRLF, ANY_LINE_END):
            raise ValueError(f"{self.line_end!r} is none of the known line ends")

    @property
    def separator_pattern(self) -> str:
        return (
            self.separator if self.separator.isalnum() else BACKSLASH + self.separator
        )

    @property
    def quoted_pattern(self) -> str:
        """Regex for the contents of a quoted field, excluding the enclosing quotes."""
        if self.escape == QUOTE:
            return '(?:[^"]++|"")*+'
        return (
            r'(?:[^"\\]++|\\.?|"")*+'
            if QUOTE in self.escape
            else r'(?:[^"\\]++|\\.?)*+'
        )

    def applied(self, build_expr: Callable[["Dialect"], Column]) -> Column:
        return build_expr(self)


@dataclass(frozen=True)
class PerRowDialect:
    """A set of dialects, selected per row by the `separator` column."""

    dialects: tuple[Dialect, ...]

    def applied(self, build_expr: Callable[[Dialect], Column]) -> Column:
        """Build one CASE branch per dialect so that each uses constant regex patterns."""
        first, *others = self.dialects
        case_expr = when(col("separator") == first.separator, build_expr(first))
        for dialect in others:
            case_expr = case_expr.when(
                col("separator") == dialect.separator, build_expr(dialect)
            )
        return case_expr


DEFAULT_DIALECT = Dialect()
PAIRED_QUOTES = Dialect(escape=QUOTE, quotes_anywhere=True, line_end=LINE_FEED)


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def is_well_formed(record: Column, dialect: Dialect = DEFAULT_DIALECT) -> Column:
    """Check whether every field in a record is either unquoted or fully quoted."""
    separator = dialect.separator_pattern
    field_pattern = rf'(?:"{dialect.quoted_pattern}"|(?!")[^{separator}\r\n]*+)'
    all_unquoted = ~(
        record.contains(QUOTE) | record.contains("\n") | record.contains("\r")
    )
    return all_unquoted | record.rlike(
        rf"(?s)\A{field_pattern}(?:{separator}{field_pattern})*+\z"
    )


def split_records(text: Column, dialect: Dialect) -> Column:
    """Split text into an array of records, dropping line terminators and empty lines.

    An unclosed quote consumes the rest of the text.
    """
    return regexp_extract_all(text, lit(_record_pattern(dialect)), 0)


def split_fields(record: Column, dialect: Dialect = DEFAULT_DIALECT) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    quote_aware_split = _match_fields(
        record, _field_pattern(dialect, ends_with_line=False), dialect
    )
    simple_split = split(record, dialect.separator_pattern)
    return when(record.contains(QUOTE), quote_aware_split).otherwise(simple_split)


def unquote(field: Column, dialect: Dialect = DEFAULT_DIALECT) -> Column:
    """Unquote and unescape a field. Empty fields become null, whether quoted or not.

    A field with text after its closing quote is returned unchanged.
    """
    if dialect.quotes_anywhere:
        inner = regexp_extract(field, r'(?s)\A"(.*)"\z', 1)
        empty_values = ["", '""']
    else:
        inner = regexp_extract(field, rf'(?s)\A"({dialect.quoted_pattern})"?\z', 1)
        empty_values = ["", '"', '""']
    escape_patterns = {
        BACKSLASH: r'\\(["\\])',
        QUOTE: '"(")',
        EITHER_ESCAPE: r'[\\"](["\\])',
    }
    unescaped = regexp_replace(inner, escape_patterns[dialect.escape], "$1")
    text = when(field.startswith(QUOTE) & (inner != ""), unescaped).otherwise(field)
    return when(~field.isin(empty_values), text)


def unquote_all(fields: Column, dialect: Dialect = DEFAULT_DIALECT) -> Column:
    return transform(fields, lambda field: unquote(field, dialect))


@built_once
def record_cells(dialect: Dialect | PerRowDialect) -> Column:
    """Parse the `record_text` column into an array of cells."""
    return dialect.applied(
        lambda d: unquote_all(split_fields(col("record_text"), d), d)
    )


def to_csv_record(cells: Column) -> Column:
    """Serialize an array of cells as a well-formed, non-empty record in the default dialect."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = concat(lit(QUOTE), regexp_replace(cell, r'["\\]', r"\\$0"), lit(QUOTE))
        return when(cell.rlike(r'[",\r\n\ufeff]'), quoted).otherwise(cell)

    record = array_join(transform(cells, quote_if_needed), ",", "")
    return regexp_replace(record, r"\A\z", '""')


def pad_or_truncate(fields: Column, width: Column) -> Column:
    """Resize an array of fields to `width` by padding with nulls or truncating."""
    padded = concat(fields, array_repeat(lit(None).cast("string"), width))
    return when(size(fields) == width, fields).otherwise(F.slice(padded, 1, width))


def ends_in_quotes(line: Column, starts_in_quotes: bool, dialect: Dialect) -> Column:
    """Check whether an LF-delimited line ends inside quotes, given its initial quote state."""
    if dialect.quotes_anywhere:
        quote_count = octet_length(line) - octet_length(replace(line, lit(QUOTE)))
        return quote_count % 2 != int(starts_in_quotes)
    field_end = f"(?:{dialect.separator_pattern}|{dialect.line_end})"
    closed_fields = f"(?:{_field_pattern(dialect)}{field_end})*+"
    unclosed_quote_pattern = rf'(?s)\A{closed_fields}"{dialect.quoted_pattern}\z'
    if starts_in_quotes:
        return ~line.contains(QUOTE) | concat(lit(QUOTE), line).rlike(
            unclosed_quote_pattern
        )
    return line.contains(QUOTE) & line.rlike(unclosed_quote_pattern)


def count_record_starts(
    line: Column, starts_in_quotes: bool, dialect: Dialect
) -> Column:
    """Count the records that start in an LF-delimited line, given its initial quote state."""
    if dialect.line_end == ANY_LINE_END:
        text = concat(lit(QUOTE), line) if starts_in_quotes else line
        return regexp_count(text, lit(_record_pattern(dialect))) - int(starts_in_quotes)
    empty_lines = ["", "\r"] if dialect.line_end == LINE_FEED_OR_CRLF else [""]
    return lit(0) if starts_in_quotes else (~line.isin(empty_lines)).cast("int")


def parse_malformed_record(
    record: Column, dialect: Dialect = DEFAULT_DIALECT
) -> Column:
    """Parse a record with malformed quoting into an array of cells on a best-effort basis.

    A quoted field ends at the first quote followed by a separator or the end of the record.
    Escaped and doubled quotes are skipped if a later quote can close the field, and stray quotes
    are preserved. Otherwise, a field such as `"big" one` is kept verbatim, and a field with an
    unclosed quote extends to the end of the record.
    """
    separator = dialect.separator_pattern
    closing_quote = rf'"(?={separator}|\z)'
    next_opening_quote = f'{separator}"(?!{separator}|"|\\z)'
    escape_aware = (
        rf'"(?:\\.|""|(?!{closing_quote}|{next_opening_quote}).)*+{closing_quote}'
    )
    escape_unaware = rf'"(?:(?!{closing_quote}|{next_opening_quote}).)*+{closing_quote}'
    verbatim = f'(?:"[^"]*+"?)?+[^{separator}]*+'
    fields = _match_fields(
        record, f"(?:{escape_aware}|{escape_unaware}|{verbatim})", dialect
    )

    def unquote_field(field: Column) -> Column:
        inner = regexp_replace(field, r'(?s)\A"(?:(.*)"|([^"]*+))\z', "$1$2")
        unescaped = regexp_replace(inner, r'\\(["\\])|"(")', "$1$2")
        return nullif(when(inner != field, unescaped).otherwise(field), lit(""))

    return transform(fields, unquote_field)


def _record_pattern(dialect: Dialect) -> str:
    field = _field_pattern(dialect)
    return (
        rf"(?s)(?!{dialect.line_end}|\z){field}(?:{dialect.separator_pattern}{field})*+"
    )


def _field_pattern(dialect: Dialect, ends_with_line: bool = True) -> str:
    stop_chars = dialect.separator_pattern + QUOTE * dialect.quotes_anywhere
    unquoted = (
        rf"[^{stop_chars}\r\n]++|(?!{dialect.line_end})\r"
        if ends_with_line
        else f"[^{stop_chars}]++"
    )
    if dialect.quotes_anywhere:
        return f'(?:{unquoted}|"[^"]*+"?)*+'
    return f'(?:"{dialect.quoted_pattern}"?+)?+(?:{unquoted})*+'


def _match_fields(record: Column, field_pattern: str, dialect: Dialect) -> Column:
    """Extract all fields, prepending a separator to the record to avoid zero-length matches."""
    pattern = f"(?s){dialect.separator_pattern}({field_pattern})"
    return regexp_extract_all(concat(lit(dialect.separator), record), lit(pattern), 1)
