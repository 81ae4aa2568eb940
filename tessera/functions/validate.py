"""Typed checks of raw value text, as Column expressions (no UDF).

Each data type has an exact grammar.  Spark's casts are looser than that
grammar (they trim, take ``1d`` or ``NaN`` as numbers, ``yes`` as a boolean and
``2023`` as a year), so every cast below is guarded by an anchored regex and
runs as ``try_cast``.

Rules:

* String: any text without a control character other than newline, carriage
  return and tab.
* Number: only ``0-9 . + - e E``, one dot at most, a finite double, no trimming.
* Boolean: exactly ``0`` or ``1``.
* Time: RFC 3339, ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DD`` or integer epoch
  seconds; no zone means UTC.
* Point: after trimming ``x,y`` or ``x y``, either in parentheses, or a JSON
  object with numeric ``x`` and ``y`` (other keys are ignored).
* Relation: anything.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.documents import json_number, json_object

# Control characters (Unicode category Cc) other than tab, newline and carriage return.
CONTROL_CHARS = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x7F-\\x9F]"
NUMBER_CHARS = "\\A[0-9.+eE-]+\\z"
NUMBER_GRAMMAR = "\\A[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"
RFC3339 = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})\\z"
NAIVE_DATETIME = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"
DATE_ONLY = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
EPOCH_SECONDS = "\\A[+-]?[0-9]{1,19}\\z"
# Range of epoch seconds that map to a calendar date (years -262143 to 262142).
EPOCH_MIN = -8334601228800
EPOCH_MAX = 8210266876799

_TRIM = "(?U)^\\s+|\\s+$"


def _utrim(c: Column) -> Column:
    return F.regexp_replace(c, _TRIM, "")


def check_string(v: Column) -> Column:
    """Reject reason of a String value, or null."""
    return F.when(v.rlike(CONTROL_CHARS), F.lit("InvalidCharacters"))


def check_number(v: Column) -> tuple[Column, Column]:
    """(number, reject reason) of a Number value."""
    dots = F.length(v) - F.length(F.regexp_replace(v, "\\.", ""))
    parsed = v.try_cast("double")
    finite = parsed.isNotNull() & ~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf")))
    reason = (
        F.when(F.length(v) == 0, "EmptyInput")
        .when(~v.rlike(NUMBER_CHARS), "InvalidCharacters")
        .when(dots > 1, "MultipleDecimalPoints")
        .when(~v.rlike(NUMBER_GRAMMAR) | ~F.coalesce(finite, F.lit(False)), "ParseFailure")
    )
    return F.when(reason.isNull(), parsed), reason


def check_boolean(v: Column) -> tuple[Column, Column]:
    """(boolean, reject reason) of a Boolean value: exactly '0' or '1'."""
    ok = v.isin("0", "1")
    return F.when(ok, v == "1"), F.when(~ok, F.lit("ParseFailure"))


def check_time(v: Column) -> tuple[Column, Column]:
    """(UTC timestamp, reject reason) of a Time value."""
    rfc = F.when(v.rlike(RFC3339), F.upper(v).try_cast("timestamp"))
    naive = F.when(v.rlike(NAIVE_DATETIME), F.concat(v, F.lit("+00:00")).try_cast("timestamp"))
    date = F.when(v.rlike(DATE_ONLY), F.concat(v, F.lit("T00:00:00+00:00")).try_cast("timestamp"))
    secs = F.when(v.rlike(EPOCH_SECONDS), v.try_cast("long"))
    epoch = F.when(secs.between(EPOCH_MIN, EPOCH_MAX), F.timestamp_seconds(secs))
    ts = F.coalesce(rfc, naive, date, epoch)
    reason = F.when(F.length(v) == 0, "EmptyInput").when(ts.isNull(), "ParseFailure")
    return F.when(reason.isNull(), ts), reason


# A coordinate; (?iU) below makes it case-insensitive and \\s Unicode-aware.
_FL = "([+-]?(?:inf(?:inity)?|nan|(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:e[+-]?[0-9]+)?))"
PAIR = f"(?iU)^\\(?\\s*{_FL}(?:\\s*,\\s*|\\s+){_FL}\\s*\\)?$"


def check_point(v: Column) -> tuple[Column, Column, Column]:
    """(x, y, reject reason) of a Point value."""
    t = _utrim(v)
    pair = F.when(t.startswith("(") == t.endswith(")"), t)
    document = json_object(F.when(t.startswith("{"), t))
    x, y = (F.coalesce(F.regexp_extract(pair, PAIR, k).try_cast("double"), json_number(document, f"$.{axis}")) for k, axis in ((1, "x"), (2, "y")))
    return x, y, F.when(x.isNull() | y.isNull(), F.lit("ParseFailure"))


def reject_reason(data_type: Column, value: Column) -> Column:
    """Reject reason of ``value`` checked against ``data_type`` (a type name, or null when the
    property is not declared, giving ``UnknownProperty``); null when the value is accepted."""
    return (
        F.when(data_type.isNull(), F.lit("UnknownProperty"))
        .when(value.isNull(), F.lit("EmptyInput"))
        .when(data_type == "String", check_string(value))
        .when(data_type == "Number", check_number(value)[1])
        .when(data_type == "Boolean", check_boolean(value)[1])
        .when(data_type == "Time", check_time(value)[1])
        .when(data_type == "Point", check_point(value)[2])
    )


def typed_values(data_type: Column, value: Column, reason: Column) -> dict[str, Column]:
    """Typed columns of an accepted value (``reason`` null), each filled only for its type."""
    ok = reason.isNull()
    px, py, _ = check_point(value)
    return {
        "number": F.when(ok & (data_type == "Number"), value.try_cast("double")),
        "boolean": F.when(ok & (data_type == "Boolean"), value == "1"),
        "time_ts": F.when(ok & (data_type == "Time"), check_time(value)[0]),
        "point_x": F.when(ok & (data_type == "Point"), px),
        "point_y": F.when(ok & (data_type == "Point"), py),
    }


def typed_columns(data_type: Column, value: Column) -> dict[str, Column]:
    """Typed columns and reject reason of ``value`` checked against ``data_type``, in one dict.

    Convenient for small inputs; jobs compute ``reject_reason`` in one
    projection and ``typed_values`` in the next, so the checks are not
    repeated per output column.
    """
    reason = reject_reason(data_type, value)
    out = typed_values(data_type, value, reason)
    out["reject_reason"] = reason
    return out
