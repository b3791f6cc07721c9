"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; the only Python helper is ``strip_accents`` in ``text``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.to_date(F.to_utc_timestamp(col(ts), F.current_timezone()))


def utc_month(ts) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def ts_lit(text: str) -> Column:
    """Timestamp literal from ISO text with an offset, e.g. '2025-01-01T00:00:00Z'."""
    return F.to_timestamp(F.lit(text.replace("Z", "+00:00")), "yyyy-MM-dd'T'HH:mm:ssXXX")


def date_lit(text: str) -> Column:
    return F.to_date(F.lit(text))


# --- event parameters ------------------------------------------------------


def param_entry(key: str, params="params") -> Column:
    """First entry of the key/value array whose key is ``key`` (null if none)."""
    return F.get(F.filter(col(params), lambda p: p["key"] == F.lit(key)), 0)


def param_int(key: str, params="params") -> Column:
    return param_entry(key, params)["value"]["int_value"]


def param_str(key: str, params="params") -> Column:
    return param_entry(key, params)["value"]["string_value"]


def param_id(key: str, params="params") -> Column:
    """Integer id sent as int_value, or as text in string_value by some clients."""
    value = param_entry(key, params)["value"]
    return F.coalesce(value["int_value"], value["string_value"].try_cast("bigint"))


# --- money and dates -------------------------------------------------------


def amount(price="price", quantity="quantity") -> Column:
    """price × quantity with a missing factor counted as 0, as money."""
    return (
        F.coalesce(col(price), F.lit(0)).cast(MONEY)
        * F.coalesce(col(quantity), F.lit(0))
    ).cast(MONEY)


def completed_years(start, end) -> Column:
    """Whole years from date ``start`` to date ``end`` by month and day.

    A 29 February start completes its years on 1 March of common years.
    """
    start, end = col(start), col(end)
    before = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return (F.year(end) - F.year(start) - F.when(before, 1).otherwise(0)).cast("int")


def completed_months(start, end) -> Column:
    """Whole months from date ``start`` to date ``end`` by month and day."""
    start, end = col(start), col(end)
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return (months - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)).cast(
        "int"
    )


# --- offer metadata --------------------------------------------------------


def extra_field(field: str, extra="extra") -> Column:
    """A top-level field of the offer's JSON ``extra`` (null when absent or invalid)."""
    return F.get_json_object(col(extra), f"$.{field}")


def artist_name(extra="extra") -> Column:
    """Author of the offer, else its performer, trimmed; null when blank."""
    raw = F.coalesce(extra_field("author", extra), extra_field("performer", extra))
    return F.nullif(F.trim(raw), F.lit(""))


def md5_hex(text) -> Column:
    return F.md5(col(text).cast("string"))
