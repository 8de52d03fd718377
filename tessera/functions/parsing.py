"""Parse coordinate and time text with built-in expressions only.

Raw files hold coordinates as text ("x,y", "(x,y)", "x1,y1,x2,y2") and times as
"yyyy-MM-dd HH:mm:ss". These helpers turn such text into typed columns and
return null where the text is not valid, so a loader can filter, quarantine or
fail on invalid rows. Everything stays inside whole-stage codegen.

Validity of a whole field list is one anchored regular expression, so the
test a loader filters on is a single predicate on the raw text. The values
are split-and-cast expressions with no regular expression in them: they are
meant for rows the predicate accepted. When the optimizer pushes a later
filter (an extent, a window) down to the scan it copies these expressions
into it, and the copies then cost a cast each, not another regex match.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# fraction alone. Exponents, NaN, Infinity and type suffixes are not numbers.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
# A field: a number with optional white space around it.
FIELD = rf"\s*{NUMBER}\s*"

# Point lines: two number fields, then any further fields whatever they hold.
POINT_LINE_PATTERN = rf"^{FIELD},{FIELD}(?:,[\s\S]*)?\z"
# Exactly two number fields.
POINT_PAIR_PATTERN = rf"^{FIELD},{FIELD}\z"
# Exactly four number fields.
RECT_PATTERN = rf"^{FIELD},{FIELD},{FIELD},{FIELD}\z"

# The one accepted wall-clock layout, 24-hour: yyyy-MM-dd HH:mm:ss.
WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _number(field: Column) -> Column:
    # The cast ignores the surrounding white space the patterns allow, so a
    # field the pattern accepted needs no trimming first.
    return field.try_cast("double")


def _field(text: Column, i: int) -> Column:
    # The i-th comma field (from 0) by byte search on the UTF-8 text, without
    # building an array of all fields.
    upto = F.substring_index(text, ",", i + 1)
    return upto if i == 0 else F.substring_index(upto, ",", -1)


def _all_finite(text: Column, fields: int) -> Column:
    # A number needs more than 300 digits to exceed a double, so short texts are not cast.
    long_fields = [F.abs(_number(_field(text, i))) < F.lit(float("inf")) for i in range(fields)]
    return (F.length(text) <= 300) | reduce(and_, long_fields)


def _point_text(text: Column | str, strip_parens: bool) -> Column:
    t = _col(text)
    return F.translate(t, "()", "") if strip_parens else t


def point_is_valid(text: Column | str, *, strip_parens: bool = False, exact_fields: bool = False) -> Column:
    """True when the text is a valid point, false otherwise (never null).

    ``strip_parens`` deletes every parenthesis first, as trip feeds write
    "(x,y)". With ``exact_fields`` the text must hold exactly two fields;
    otherwise further fields are ignored whatever they hold.
    """
    pattern = POINT_PAIR_PATTERN if exact_fields else POINT_LINE_PATTERN
    t = _point_text(text, strip_parens)
    return F.coalesce(t.rlike(pattern) & _all_finite(t, 2), F.lit(False))


def point_xy(text: Column | str, *, strip_parens: bool = False) -> tuple[Column, Column]:
    """x and y of point text that :func:`point_is_valid` accepts.

    Only splits and casts; on text the predicate rejects the values mean
    nothing, so filter on the predicate first.
    """
    t = _point_text(text, strip_parens)
    return _number(_field(t, 0)), _number(_field(t, 1))


def rect_is_valid(text: Column | str) -> Column:
    """True when the text holds exactly four decimal fields (never null)."""
    return F.coalesce(_col(text).rlike(RECT_PATTERN) & _all_finite(_col(text), 4), F.lit(False))


def rect_bounds(text: Column | str) -> tuple[Column, Column, Column, Column]:
    """(xmin, ymin, xmax, ymax) of rectangle text that :func:`rect_is_valid` accepts.

    The two corners may come in any order; they are ordered here.
    """
    t = _col(text)
    x1, y1, x2, y2 = (_number(_field(t, i)) for i in range(4))
    return F.least(x1, x2), F.least(y1, y2), F.greatest(x1, x2), F.greatest(y1, y2)


def wall_clock_is_valid(text: Column | str) -> Column:
    """True when the text reads yyyy-MM-dd HH:mm:ss and names a real time (never null)."""
    t = _col(text)
    return F.coalesce(t.rlike(WALL_CLOCK_PATTERN) & t.try_cast("timestamp_ntz").isNotNull(), F.lit(False))


def wall_clock_value(text: Column | str) -> Column:
    """timestamp_ntz of text that :func:`wall_clock_is_valid` accepts."""
    return _col(text).try_cast("timestamp_ntz")
