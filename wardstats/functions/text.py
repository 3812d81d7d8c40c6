"""Parsing and formatting of feed text, as Spark Column expressions.

Feeds arrive as text. Every parse here is total: text that does not fit
gives NULL instead of failing the job, and the validation jobs report it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

from wardstats.schemas import FALSE_WORDS, LATITUDE, LONGITUDE, MEASURE, MISSING_TOKENS, TRUE_WORDS

# \A and \z anchor at the very ends; "$" would also match before a final newline.
FACILITY_ID_PATTERN = r"\A[0-9]{6}\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SLASH_YMD_PATTERN = r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z"
SLASH_MDY_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# "POINT (lon lat)" at the start of the text, upper case, one space before the
# bracket; both numbers need digits on each side of the decimal point.
POINT_PATTERN = r"\APOINT \(([+-]?[0-9]+\.[0-9]+)\s+([+-]?[0-9]+\.[0-9]+)\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_ref(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Given a column name, the functions below build one SQL expression: a
# single call into the JVM instead of one per operator, which keeps plan
# construction cheap for the dozens of text columns a feed has. Given a
# Column, they build the same expression with the Column API.

_TOKEN_LIST = ", ".join(sql_literal(t) for t in MISSING_TOKENS)


def normalize_missing(c: Column | str) -> Column:
    """Missing-value tokens become NULL; every other text is kept as is."""
    if isinstance(c, str):
        r = sql_ref(c)
        return F.expr(f"CASE WHEN {r} IN ({_TOKEN_LIST}) THEN NULL ELSE {r} END")
    return F.when(~c.isin(*MISSING_TOKENS), c)


def is_facility_id(c: Column | str) -> Column:
    """True for exactly six ASCII digits, with no trimming; NULL gives false."""
    if isinstance(c, str):
        return F.expr(f"coalesce({sql_ref(c)} RLIKE {sql_literal(FACILITY_ID_PATTERN)}, false)")
    return F.coalesce(c.rlike(FACILITY_ID_PATTERN), F.lit(False))


def is_decimal_text(c: Column | str) -> Column:
    """Optional sign, digits, optional fraction. NULL for NULL input."""
    if isinstance(c, str):
        return F.expr(f"{sql_ref(c)} RLIKE {sql_literal(DECIMAL_PATTERN)}")
    return c.rlike(DECIMAL_PATTERN)


def is_integer_text(c: Column | str) -> Column:
    """Optional sign and digits only. NULL for NULL input."""
    if isinstance(c, str):
        return F.expr(f"{sql_ref(c)} RLIKE {sql_literal(INTEGER_PATTERN)}")
    return c.rlike(INTEGER_PATTERN)


def decimal_sql(ref: str, dtype: str = "decimal(18,4)") -> str:
    """SQL for :func:`decimal_text` over a quoted column reference."""
    return f"CASE WHEN {ref} RLIKE {sql_literal(DECIMAL_PATTERN)} THEN try_cast({ref} AS {dtype}) END"


def decimal_text(c: Column | str, dtype: DataType | str = MEASURE) -> Column:
    """Decimal text to an exact decimal, rounded half away from zero.

    Anything that is not plain decimal text, or does not fit, gives NULL.
    """
    type_name = dtype if isinstance(dtype, str) else dtype.simpleString()
    if isinstance(c, str):
        return F.expr(decimal_sql(sql_ref(c), type_name))
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(type_name))


def week_sql(ref: str) -> str:
    """SQL for :func:`parse_week` over a quoted column reference."""
    return (
        f"CASE WHEN {ref} RLIKE {sql_literal(ISO_DATE_PATTERN)} THEN try_to_date({ref}, 'yyyy-MM-dd') "
        f"WHEN {ref} RLIKE {sql_literal(SLASH_YMD_PATTERN)} THEN try_to_date({ref}, 'yyyy/MM/dd') "
        f"WHEN {ref} RLIKE {sql_literal(SLASH_MDY_PATTERN)} THEN try_to_date({ref}, 'M/d/yyyy') END"
    )


def parse_week(c: Column | str) -> Column:
    """Week text as YYYY-MM-DD, YYYY/MM/DD or M/D/YYYY; anything else is NULL.

    Impossible calendar dates (2022-02-30) are NULL as well.
    """
    if isinstance(c, str):
        return F.expr(week_sql(sql_ref(c)))
    return (
        F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(SLASH_YMD_PATTERN), F.try_to_date(c, "yyyy/MM/dd"))
        .when(c.rlike(SLASH_MDY_PATTERN), F.try_to_date(c, "M/d/yyyy"))
    )


def parse_iso_date(c: Column | str) -> Column:
    """YYYY-MM-DD text to a date; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def point_matches(c: Column | str) -> Column:
    """True when the text starts with a well-formed ``POINT (lon lat)``."""
    if isinstance(c, str):
        return F.expr(f"coalesce({sql_ref(c)} RLIKE {sql_literal(POINT_PATTERN)}, false)")
    return F.coalesce(c.rlike(POINT_PATTERN), F.lit(False))


def point_sql(ref: str, group: int) -> str:
    """SQL for the raw text of one point coordinate (1 = longitude, 2 = latitude), or NULL."""
    pattern = sql_literal(POINT_PATTERN)
    return f"CASE WHEN {ref} RLIKE {pattern} THEN regexp_extract({ref}, {pattern}, {group}) END"


def extract_point(c: Column | str) -> tuple[Column, Column]:
    """``POINT (lon lat)`` text to (latitude, longitude) decimals.

    Text that does not start with the point gives NULL for both. A value
    that does not fit decimal(8,6) or decimal(9,6) is NULL on its own.
    """
    if isinstance(c, str):
        r = sql_ref(c)
        return (
            F.expr(f"try_cast({point_sql(r, 2)} AS {LATITUDE.simpleString()})"),
            F.expr(f"try_cast({point_sql(r, 1)} AS {LONGITUDE.simpleString()})"),
        )
    ok = point_matches(c)
    lon = F.regexp_extract(c, POINT_PATTERN, 1)
    lat = F.regexp_extract(c, POINT_PATTERN, 2)
    return F.when(ok, lat.try_cast(LATITUDE)), F.when(ok, lon.try_cast(LONGITUDE))


def point_text(c: Column | str, group: int) -> Column:
    """The raw text of one point coordinate (1 = longitude, 2 = latitude), or NULL."""
    if isinstance(c, str):
        return F.expr(point_sql(sql_ref(c), group))
    return F.when(point_matches(c), F.regexp_extract(c, POINT_PATTERN, group))


def to_score(c: Column | str) -> Column:
    """Rating text of an optional sign and digits to an integer, else NULL."""
    if isinstance(c, str):
        r = sql_ref(c)
        return F.expr(f"CASE WHEN {r} RLIKE {sql_literal(INTEGER_PATTERN)} THEN try_cast({r} AS int) END")
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(IntegerType()))


def _flag_word_sql(ref: str) -> str:
    return f"lower(regexp_replace({ref}, {sql_literal(r'\A\s+|\s+\z')}, ''))"


_TRUE_LIST = ", ".join(sql_literal(w) for w in TRUE_WORDS)
_FALSE_LIST = ", ".join(sql_literal(w) for w in FALSE_WORDS)


def to_flag(c: Column | str) -> Column:
    """Yes/no style text to a boolean; unrecognised text and NULL give NULL.

    The text is compared after trimming white space and ignoring case.
    """
    if not isinstance(c, str):
        w = F.lower(F.regexp_replace(c, r"\A\s+|\s+\z", ""))
        return F.when(w.isin(*TRUE_WORDS), F.lit(True)).when(w.isin(*FALSE_WORDS), F.lit(False))
    w = _flag_word_sql(sql_ref(c))
    return F.expr(f"CASE WHEN {w} IN ({_TRUE_LIST}) THEN true WHEN {w} IN ({_FALSE_LIST}) THEN false END")


def is_flag_text(c: Column | str) -> Column:
    """True when the text is a recognised boolean word (NULL for NULL)."""
    if not isinstance(c, str):
        return F.lower(F.regexp_replace(c, r"\A\s+|\s+\z", "")).isin(*TRUE_WORDS, *FALSE_WORDS)
    return F.expr(f"{_flag_word_sql(sql_ref(c))} IN ({_TRUE_LIST}, {_FALSE_LIST})")


def flag_label(c: Column | str) -> Column:
    """TRUE gives 'Yes'; FALSE and NULL give 'No'."""
    return F.when(_col(c), F.lit("Yes")).otherwise(F.lit("No"))


def flag_color(c: Column | str) -> Column:
    """Map colour as text: green for TRUE, red for FALSE and NULL."""
    return F.when(_col(c), F.lit("[0, 255, 0]")).otherwise(F.lit("[255, 0, 0]"))


def format_date(c: Column | str) -> Column:
    """Date to ISO text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL on a NULL or zero denominator."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def percent_change(cur: Column | str, prev: Column | str) -> Column:
    """(cur - prev) * 100 / prev as a double; NULL without a previous value or on zero."""
    cur, prev = _col(cur), _col(prev)
    return F.try_divide((cur - prev).cast("double") * F.lit(100.0), prev.cast("double"))


def format_percent(c: Column | str) -> Column:
    """Two decimals, halves to even, and a percent sign: '-1.25%'."""
    c = _col(c)
    return F.when(c.isNotNull(), F.concat(F.format_string("%.2f", F.bround(c, 2)), F.lit("%")))


__all__ = [
    "decimal_text",
    "extract_point",
    "flag_color",
    "flag_label",
    "format_date",
    "format_percent",
    "is_decimal_text",
    "is_facility_id",
    "is_flag_text",
    "is_integer_text",
    "normalize_missing",
    "parse_iso_date",
    "parse_week",
    "percent_change",
    "point_matches",
    "point_text",
    "ratio",
    "to_flag",
    "to_score",
]
