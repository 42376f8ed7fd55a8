"""Column expressions shared by the fund jobs.

Every helper returns a native Spark ``Column`` so that the work stays inside
whole-stage code generation; none of them is a Python UDF. They are written to
run with ANSI mode on, which is the Spark 4 default: divisions and date parsing
never throw on bad input.
"""

from __future__ import annotations

from functools import reduce
from operator import add, mul

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Exact match of an eight-digit compact date; blanks around the digits are rejected.
COMPACT_DATE_PATTERN = r"^[0-9]{8}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_date(c: str | Column) -> Column:
    """``yyyyMMdd`` text to a date; anything but eight digits of a real day is null."""
    c = col(c)
    return F.when(c.rlike(COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def parse_day_first_date(c: str | Column) -> Column:
    """Day-first ``d/M/yyyy`` text (padded or not) to a date; empty or invalid is null."""
    return F.try_to_date(F.trim(col(c)), "d/M/yyyy")


def day_first_text(c: str | Column) -> Column:
    """Date formatted as the regulator writes it, ``dd/MM/yyyy``."""
    return F.date_format(col(c), "dd/MM/yyyy")


def months_back(c: str | Column, n: int) -> Column:
    """Date minus ``n`` months with the day clamped to the target month's length."""
    return F.add_months(col(c), -n)


def years_back(c: str | Column, n: int) -> Column:
    """Date minus ``n`` years; 29 February clamps to 28 February."""
    return F.add_months(col(c), -12 * n)


def prev_year_end(c: str | Column) -> Column:
    """31 December of the year before the date."""
    return F.date_sub(F.trunc(col(c), "year"), 1)


def prev_month_end(c: str | Column) -> Column:
    """Last day of the month before the date."""
    return F.date_sub(F.trunc(col(c), "month"), 1)


def month_end_back(c: str | Column, n: int) -> Column:
    """Last day of the month ``n`` months before the date."""
    return F.last_day(F.add_months(col(c), -n))


def same_month(c: str | Column, today: str | Column) -> Column:
    """True when the date falls in the month of ``today``; false when the date is null."""
    today_col = F.lit(today).cast("date") if isinstance(today, str) else today
    return F.coalesce(F.trunc(col(c), "month") == F.trunc(today_col, "month"), F.lit(False))


def latest_published_day(now: Column | None = None) -> Column:
    """Latest statement day the regulator has published: yesterday from 11:00, else two days ago."""
    now = F.current_timestamp() if now is None else now
    return F.date_sub(F.to_date(now), F.when(F.hour(now) > 10, 1).otherwise(2))


def round_half_even(c: str | Column, places: int = 0) -> Column:
    """Banker's rounding, the tie rule used for every rounded money figure."""
    return F.bround(col(c), places)


def float_div(a: str | Column, b: str | Column) -> Column:
    """IEEE division: x/0 is +inf or -inf by the sign of x, 0/0 is NaN, nulls propagate."""
    a, b = col(a), col(b)
    return F.when(b == 0, a * F.lit(INF)).otherwise(a / b)


def fill_nan_null(c: str | Column, value: float) -> Column:
    """Replace both NaN and null with a constant."""
    v = F.lit(value)
    return F.coalesce(F.nanvl(col(c), v), v)


def null_to_one(c: str | Column) -> Column:
    """Missing adjustment or distribution factor means no adjustment."""
    return F.coalesce(col(c), F.lit(1.0))


def sum_cols(*cols: str | Column) -> Column:
    """Row-wise sum; null if any input is null."""
    return reduce(add, [col(c) for c in cols])


def product_cols(*cols: str | Column) -> Column:
    """Row-wise product; null if any input is null."""
    return reduce(mul, [col(c) for c in cols])


def flag_s_n(c: str | Column) -> Column:
    """``S`` is true, ``N`` is false, anything else (case, blanks, other letters) is null."""
    c = col(c)
    return F.when(c == "S", F.lit(True)).when(c == "N", F.lit(False))


def series_key(fund: str | Column, series: str | Column) -> Column:
    """``9809-A``; null when either part is null."""
    return F.concat(col(fund).cast("string"), F.lit("-"), col(series))


def series_label(fund: str | Column, series: str | Column) -> Column:
    """``9809 - A``, the column label of the wide return table; null when a part is null."""
    return F.concat(col(fund).cast("string"), F.lit(" - "), col(series))


def after_first_hyphen(c: str | Column) -> Column:
    """Text after the first ``-`` (``9809-APV-FREE`` gives ``APV-FREE``); null without a hyphen."""
    return F.get(F.split(col(c), "-", 2), 1)


def last_word_heading(c: str | Column) -> Column:
    """Last blank-separated word, first letter upper and the rest lower."""
    return F.initcap(F.substring_index(F.rtrim(col(c)), " ", -1))


def strip_markup(c: str | Column) -> Column:
    """Remove every ``$$`` markup pair the registry download carries."""
    return F.replace(col(c), F.lit("$$"), F.lit(""))


def recode(c: str | Column, mapping: dict) -> Column:
    """Dictionary recode; values not in the mapping pass through unchanged."""
    if not mapping:
        return col(c)
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col(c)), col(c))
