"""Cleaning rules for source ticket fields, as Spark column expressions.

Source files are dirty on purpose: any field may be blank or hold a missing
marker, dates may be padded or impossible, numbers may carry symbols. Every
rule here is a built-in expression, so cleaning stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "no value", besides NULL and the empty string.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

# Every character Python's str.strip() treats as white space: ASCII controls
# TAB-CR and FS-US, space, NEL, no-break space, and the Unicode space
# separators, line and paragraph separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Largest magnitude that still truncates into a 64-bit integer.
_LONG_LIMIT = 9.0e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """NULL when the cell is NULL, empty or exactly one of MISSING_TOKENS."""
    c = _col(c)
    return F.when(~((c == "") | c.isin(*MISSING_TOKENS)), c)


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind.

    Most cells begin and end with a visible ASCII character and stay as they
    are; looking for that is several times faster than trimming by a list.
    """
    c = _col(c)
    bare = F.substring(c, 1, 1).between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(F.trim(c, F.lit(WHITESPACE)))


def _finite_number(c: Column) -> Column:
    """The cell without surrounding white space as a double when it is a plain decimal number, else NULL.

    The cast alone would also take "5D", "930f", "NaN" and hexadecimal text. No
    missing marker is a plain number. The text is cut out once, since an
    expression that is named twice is also computed twice.
    """
    plain = F.regexp_extract(strip_unicode(c), r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z", 0)
    num = plain.try_cast("double")
    return F.when(F.abs(num) < F.lit(_LONG_LIMIT), num)


def parse_ticket_date(c: Column | str) -> Column:
    """A real calendar date written as exactly eight digits YYYYMMDD, else NULL.

    Cells that hold nothing but the digits, which most do, take the faster cast.
    """
    c, eight = _col(c), r"^[0-9]{8}\z"
    dashed = F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2))
    padded = F.try_to_date(F.regexp_extract(strip_unicode(c), eight, 0), "yyyyMMdd")
    return F.when(c.rlike(eight), dashed.try_cast("date")).otherwise(padded)


def normalize_time(c: Column | str) -> Column:
    """Clock time as text: the number truncated toward zero, zero-padded to four.

    Missing or non-numeric values count as 0, so '930' -> '0930',
    '-5' -> '-005', '12345' -> '12345', blank -> '0000'. Up to four digits,
    the usual case, only need the zeros.
    """
    c = _col(c)
    whole = F.coalesce(_finite_number(c).cast("bigint"), F.lit(0).cast("bigint"))
    return F.when(c.rlike(r"^[0-9]{1,4}\z"), F.lpad(c, 4, "0")).otherwise(F.format_string("%04d", whole))


def is_number(c: Column | str) -> Column:
    """Whether the cell holds a number that a clock time can be made of."""
    return _finite_number(_col(c)).isNotNull()


def parse_code(c: Column | str) -> Column:
    """Infraction code: the integer part of a numeric value ('5.0' -> 5), else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{1,9}\z"), c.try_cast("int")).otherwise(_finite_number(c).try_cast("int"))


def parse_fine(c: Column | str) -> Column:
    """Fine in dollars as decimal(10,2) when numeric ('$30' and '30,00' are NULL)."""
    return strip_unicode(c).try_cast("decimal(10,2)")


def clean_description(c: Column | str) -> Column:
    """Missing text becomes 'nan'; surrounding white space is removed."""
    return strip_unicode(F.coalesce(missing_to_null(c), F.lit("nan")))


def clean_location(c: Column | str) -> Column:
    """As clean_description, then upper-cased; a missing location reads 'NAN'."""
    return F.upper(clean_description(c))
