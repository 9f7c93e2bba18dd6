"""Pure Python, character-by-character reference implementations of text parsing and formatting."""

import unicodedata
from decimal import Decimal


def parse_record(text: str) -> list[str | None] | None:
    """Parse a CSV record with backslash-escaped quotes, returning None if it is malformed."""
    cells, pos = [], 0
    while True:
        cell = ""
        if text[pos : pos + 1] == '"':
            pos += 1
            while text[pos : pos + 1] != '"':
                if pos >= len(text):
                    return None
                if text[pos : pos + 2] in ('\\"', "\\\\"):
                    pos += 1
                cell += text[pos]
                pos += 1
            pos += 1
        else:
            while pos < len(text) and text[pos] not in ",\r\n":
                cell += text[pos]
                pos += 1
        cells.append(cell or None)
        if pos == len(text):
            return cells
        if text[pos] != ",":
            return None
        pos += 1


def parse_file(
    text: str, separator: str = ",", split_on_cr: bool = True
) -> list[list[str | None]]:
    """Parse CSV text leniently, accepting doubled, escaped, stray and unclosed quotes."""
    text = text.removeprefix("\ufeff")
    line_endings = ("\n", "\r") if split_on_cr else ("\n", "\r\n")
    records, cells, pos = [], [], 0
    while pos < len(text) or cells:
        if not cells and text.startswith(line_endings, pos):
            pos += 1
            continue
        start, unquoted = pos, ""
        if text.startswith('"', pos):
            pos += 1
            while pos < len(text) and (text[pos] != '"' or text.startswith('""', pos)):
                pos += text.startswith(('""', '\\"', "\\\\"), pos)
                unquoted += text[pos]
                pos += 1
            pos += 1
        quoted_end = pos
        while pos < len(text) and not text.startswith((separator, *line_endings), pos):
            pos += 1
        cells.append((unquoted if pos == quoted_end else text[start:pos]) or None)
        if text.startswith(separator, pos):
            pos += 1
        else:
            records.append(cells)
            cells = []
    return records


def guess_separator(text: str) -> str:
    def score_separator(separator: str) -> tuple[int, int]:
        widths = [len(cells) for cells in parse_file(text, separator)]
        return (
            (widths.count(widths[0]), widths[0]) if widths and widths[0] > 1 else (0, 0)
        )

    return max(",;\t|", key=score_separator)


def format_record(
    cells: list[str | None], separator: str = ",", escape: str = "\\"
) -> str:
    def format_cell(cell: str | None) -> str:
        if cell is None:
            return '""' if len(cells) == 1 else ""
        if cell[0] != '"' and not any(
            special in cell for special in (separator, "\r", "\n")
        ):
            return cell
        escaped = cell.replace("\\", "\\\\") if escape == "\\" else cell
        return '"' + escaped.replace('"', escape + '"') + '"'

    return separator.join(map(format_cell, cells))


def column_names(header: list[str | None]) -> list[str]:
    lowercase_fields = [field.lower() for field in header if field]
    names = []
    for index, field in enumerate(header):
        field = field or ""
        if lowercase_fields.count(field.lower()) > 1:
            field += str(index)
        name = ""
        for character in field:
            if unicodedata.category(character)[0] == "L" or character.isdecimal():
                name += character
            elif not name.endswith("_"):
                name += "_"
        name = name.removesuffix("_") or f"_c{index}"
        name = "_" + name if name[0].isdecimal() else name
        used_names = {other.lower() for other in names}
        candidates = (
            name,
            *(f"{name}_{suffix}" for suffix in range(2, len(header) + 2)),
        )
        names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
    return names


def double_text(value: float) -> str:
    """Format a finite double with the fewest digits that round-trip."""
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    mantissa, exponent = f"{Decimal(repr(value)).normalize():e}".split("e")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"
