"""Text expressions: whitespace stripping, labels and account keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() removes it: ASCII blanks, tabs and line
# breaks, the information separators U+001C..U+001F, and the Unicode
# spaces (no-break, en/em, ideographic, ...). Listed by that rule.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

BLANK_CATEGORY = "(blank)"


def strip_ws(col: Column | str) -> Column:
    """Remove outer whitespace, including tabs and Unicode spaces (inner text
    kept). ``btrim`` with an explicit character set is a plain codegen'd
    string scan, not a regular expression."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def clean_category(col: Column | str) -> Column:
    """Stripped category; null or empty becomes ``(blank)``. Case is kept."""
    s = strip_ws(col)
    return F.when(s.isNull() | (s == ""), F.lit(BLANK_CATEGORY)).otherwise(s)


def label_key(col: Column | str) -> Column:
    """Key for matching budget labels: stripped and lower-cased."""
    return F.lower(strip_ws(col))


def account_key(col: Column | str) -> Column:
    """Account spelling unified: lower case, spaces and underscores removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(c), " _", "")


def title_label(col: Column | str) -> Column:
    """Strip, then capitalize the first letter of every run of letters.

    ``'us large-cap'`` gives ``'Us Large-Cap'``; a result of ``'Nan'`` or ``''``
    is null (a spreadsheet's rendering of an empty cell).
    """
    s = strip_ws(col)
    runs = F.regexp_extract_all(s, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)),
                                  F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    out = F.array_join(fixed, "")
    return F.when(out.isin("Nan", ""), F.lit(None).cast("string")).otherwise(out)
