"""Column expressions shared by every job.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that is an ISO date-time: date, a space or T, time, optional fraction.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"

# An ISO-8601 instant: as above, followed by Z or a +HH:MM / -HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$"

# Leading or trailing white space, including tabs and no-break spaces.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

# Short Portuguese month names, January to December, used by seasonal reports.
MONTH_NAMES_PT = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Trim white space of any kind (space, tab, no-break space) at both ends."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def fold_lower(c: Column | str) -> Column:
    """Lower case of each character by itself; of two resulting characters the first."""
    return F.array_join(F.transform(F.split(col_of(c), ""), lambda ch: F.substring(F.lower(ch), 1, 1)), "")


def fold_upper(c: Column | str) -> Column:
    """Upper case of each character by itself; one without a single upper-case character stays."""
    return F.array_join(F.transform(F.split(col_of(c), ""), lambda ch: F.when(F.length(F.upper(ch)) == 1, F.upper(ch))
                                    .otherwise(ch)), "")


def parse_iso_datetime(c: Column | str) -> Column:
    """Safe cast of ISO date-time text to ``timestamp_ntz``.

    The value is kept only when the trimmed text has the ISO shape and names a
    real calendar date and time; any other text gives null.
    """
    text = F.trim(col_of(c))
    return F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def coerce_to_timestamp(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as ``timestamp_ntz``, whatever its stored type."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.col(name)
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        return F.col(name).cast("timestamp_ntz")
    return parse_iso_datetime(F.col(name).cast("string"))


def parse_event_time(c: Column | str) -> Column:
    """ISO-8601 instant text (``Z`` or ``+00:00`` offset) to a UTC timestamp."""
    text = F.trim(col_of(c))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round a double half away from zero on its scaled value.

    One rule holds for all amounts: the scaled double (``x * 100`` for cents) is
    rounded, as SQL engines do. An amount that is written as a tie may lie on
    either side of it: 1.005 * 100 is 100.49999999999999 and gives 1.0, while
    1.115 * 100 is 111.50000000000001 and gives 1.12.
    """
    scale = float(10**digits)
    return F.round(col_of(c) * scale) / scale


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round a double half to even on its scaled value (banker's rounding)."""
    scale = float(10**digits)
    return F.rint(col_of(c) * scale) / scale


def to_cents(c: Column | str) -> Column:
    """A money amount with at most two decimals as a whole number of cents."""
    return F.round(col_of(c) * 100.0).cast("long")


def from_cents(c: Column | str) -> Column:
    """Whole cents back to a double amount."""
    return col_of(c).cast("double") / 100.0


def div_round_half_away(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number, exactly.

    Both operands are whole numbers; ``den`` must be positive. Null when
    ``den`` is null or zero.
    """
    twice = num * 2
    pos = F.call_function("div", twice + den, den * 2)
    neg = -F.call_function("div", -twice + den, den * 2)
    return F.when(den > 0, F.when(num >= 0, pos).otherwise(neg))


def exact_mean(total: Column, count: Column, digits: int) -> Column:
    """Mean of whole numbers ``total / count`` rounded half away to ``digits``.

    ``total`` is a sum of whole numbers (cents, items, days); the result is a
    double with ``digits`` decimals, or null when ``count`` is zero.
    """
    scale = 10**digits
    return div_round_half_away(total * scale, count).cast("double") / float(scale)


def share_at_least(good: Column, evaluated: Column, mostly: float) -> Column:
    """True when ``good / evaluated >= mostly``, compared exactly in decimals."""
    # decimal(20,0) holds any long; a wider operand would make Spark drop the
    # product's fractional digits to stay within 38 digits of precision.
    threshold = F.lit(Decimal(str(mostly)))
    return good.cast("decimal(20,0)") >= threshold * evaluated.cast("decimal(20,0)")


def month_start(c: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(col_of(c).cast("date"), "month")


def month_label(c: Column | str) -> Column:
    """``yyyy-MM`` label of a date or timestamp."""
    return F.date_format(col_of(c), "yyyy-MM")


def month_name_pt(month_number: Column | str) -> Column:
    """Portuguese short month name for a month number 1 to 12."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_PT])
    return F.element_at(names, col_of(month_number).cast("int"))


def last_path_segment(c: Column | str) -> Column:
    """Text after the last ``/``, or the whole text when there is none."""
    return F.substring_index(col_of(c), "/", -1)


def null_as(c: Column | str, default: str = "?") -> Column:
    return F.coalesce(col_of(c), F.lit(default))


def list_size(c: Column | str) -> Column:
    """Length of an array column, with a null array counting as empty."""
    return F.coalesce(F.size(col_of(c)), F.lit(0)).cast("long")


def non_empty(c: Column | str) -> Column:
    return F.coalesce(F.size(col_of(c)) > 0, F.lit(False))


def nulls_last_key(*cols: Column | str) -> Column:
    """A struct that sorts by ``cols`` ascending with nulls last.

    Structs compare field by field, so pairing each value with its null flag
    puts missing values after present ones. ``min`` of this struct is a
    partially aggregated pick of the first row of a group.
    """
    fields = []
    for i, c in enumerate(cols):
        c = col_of(c)
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)
