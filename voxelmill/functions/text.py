"""SQL expression builders for parsing and formatting the lines and numbers in imaging tools' text files."""

from string import ascii_lowercase, ascii_uppercase

from voxelmill.functions.columns import literal

_TOKEN = literal(r"[^ \t\r\n]+")
_NUMBER = literal(r"\A[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?\z")


def tokens(text: str) -> str:
    """Return SQL that splits ``text`` into non-empty tokens on spaces, tabs and line endings."""
    return f"regexp_extract_all({text}, {_TOKEN}, 0)"


def non_blank_lines(text: str) -> str:
    """Return SQL that splits ``text`` into lines, dropping empty and whitespace-only ones."""
    return rf"filter(split({text}, '\n'), line -> line RLIKE {_TOKEN})"


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace from ``text``."""
    return rf"btrim({text}, ' \t\r\n')"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases ASCII only. ``lower`` also folds Unicode look-alikes and is slow to initialize."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def number(token: str) -> str:
    """Return SQL that parses a finite decimal number, or null. A plain cast would also accept ``nan`` or ``1f``."""
    value = f"try_cast({token} AS double)"
    return f"CASE WHEN {token} RLIKE {_NUMBER} AND abs({value}) < double('inf') THEN {value} END"


def join_lines(lines: str) -> str:
    """Return SQL that joins an array of lines into file content, terminating each with a line feed."""
    return rf"concat_ws('\n', {lines}, '')"


def fixed_point(value: str, decimals: int) -> str:
    """Return SQL that formats ``value`` with fixed decimal places. Null becomes ``nan`` to preserve its position."""
    return f"if({value} IS NULL, 'nan', format_string('%.{decimals}f', {value}))"
