"""Splitting one access-log line into its positional fields.

The split rule, applied to each line:

* one trailing carriage return is dropped;
* the line is cut at every single space, so two spaces in a row make an
  empty field;
* a field that starts with a double quote runs to the next double quote that
  is followed by a space or the end of the line (or to the end of the line
  when it is never closed); the quotes are removed, and inside it a backslash
  before a double quote stands for that quote while other backslashes stay;
* empty fields are NULL; fields past the requested number are ignored.

One Java regular expression, evaluated once per line by
``regexp_extract_all``, cuts the line into its fields; its capture holds a
field's opening quote (if any) and its text, the closing quote being matched
outside the capture, so only the opening quote and the escaped quotes are
left to a cheap string step.  Everything runs in the JVM.  Use
:func:`split_fields` on a DataFrame: it computes the cut once in its own
projection, so the per-field steps never evaluate the regular expression
again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.schema import RAW_FIELDS

# One field and the space in front of it.  The capture is either a quoted
# field -- its opening quote, then anything but a closing quote (a quote
# followed by a space or the end), a backslash-quote pair counting as text --
# or a bare run of non-space characters; a closing quote is matched after
# the capture.  The lookbehinds pick the branch by whether an opening quote
# was taken.  Possessive quantifiers keep very long fields (routes with query
# strings thousands of characters long) free of backtracking.
FIELD_PATTERN = r' ("?+(?:(?<=")(?:[^"\\]++|\\"?|"(?! |\z))*+|(?<!")[^ ]*+))"?'

# White space for blank lines: space, tab, LF, vertical tab, form feed, CR.
WHITE_SPACE = " \t\n\u000b\u000c\r"

_PIECES = "_log_line_pieces"


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(line: Column) -> Column:
    """True for an empty or white-space-only line (NULL stays NULL)."""
    return F.btrim(line, F.lit(WHITE_SPACE)) == ""


def line_pieces(line: Column) -> Column:
    """The fields of a line as captured: a quoted field keeps its opening
    quote and its backslash-quote pairs."""
    return F.regexp_extract_all(F.concat(F.lit(" "), strip_line_end(line)), F.lit(FIELD_PATTERN), 1)


def field_value(piece: Column) -> Column:
    """The value of one captured field: a quoted field loses its opening
    quote and its backslash-quote pairs become quotes; NULL when empty or
    missing."""
    value = F.when(
        piece.startswith('"'), F.replace(F.substring(piece, 2, 1 << 30), F.lit('\\"'), F.lit('"'))
    ).otherwise(piece)
    return F.nullif(value, F.lit(""))


def split_fields(
    df: DataFrame, line_col: str = "line", names: Sequence[str] = RAW_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """``keep`` columns followed by one string column per positional field.

    Missing fields are NULL and fields past ``len(names)`` are ignored.
    """
    cut = df.select(*[F.col(c) for c in keep], line_pieces(F.col(line_col)).alias(_PIECES))
    pieces = F.col(_PIECES)
    return cut.select(
        *[F.col(c) for c in keep],
        *[field_value(F.get(pieces, i)).alias(name) for i, name in enumerate(names)],
    )
