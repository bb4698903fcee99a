"""Column functions that turn free text into typed values.

All are native Spark expressions (regex, casts, date construction), so they
run inside whole-stage code generation with no Python on the executors.
A missing input stays NULL; text that cannot be read becomes NULL rather
than failing the job, except in the strict converters, which raise an error
naming the column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyreel import config

# Pattern flags: (?U) Unicode classes, (?d) only '\n' ends a line.
_U = "(?dU)"
_IU = "(?idU)"

DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?\z"
DIGITS_TEXT = r"^[0-9]+\z"
SIGNED_DIGITS_TEXT = r"^-?[0-9]+\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _first_match(text: Column, pattern: str) -> Column:
    """Leftmost match of ``pattern`` in ``text``; NULL when there is none."""
    return F.nullif(F.regexp_extract(text, f"({pattern})", 1), F.lit(""))


def contains(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Whether ``text`` contains a match of ``pattern`` (NULL for NULL)."""
    return text.rlike((_IU if ignore_case else _U) + pattern)


def extract_imdb_id(link: Column) -> Column:
    """Leftmost ``tt`` + seven digits in a link; longer runs are cut."""
    return F.nullif(F.regexp_extract(link, _U + f"({config.IMDB_ID})", 1), F.lit(""))


def money_token(text: Column) -> Column:
    """Leftmost dollar amount of either money form, case-insensitive."""
    return _first_match(text, _IU + f"{config.MONEY_FORM_ONE}|{config.MONEY_FORM_TWO}")


def money_value(token: Column) -> Column:
    """Dollars of a money token.

    ``$21.5 million`` is the number times 10^6, ``billion`` times 10^9.
    Otherwise ``$``, spaces and commas are removed and the rest read as a
    number, so ``$1.234`` is 1.234 and ``$1.234.567`` is NULL.
    """
    scaled_number = F.regexp_replace(token, r"(?U)[$\s a-zA-Z]", "")
    plain_number = F.regexp_replace(token, r"(?U)[$,\s]", "")

    def number(s: Column) -> Column:
        return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))

    return (F.when(token.rlike(_IU + r"^[$]\s*\d+[.]?\d*\s*milli?on"), number(scaled_number) * F.lit(1e6))
            .when(token.rlike(_IU + r"^[$]\s*\d+[.]?\d*\s*billi?on"), number(scaled_number) * F.lit(1e9))
            .otherwise(number(plain_number)))


def parse_money(text: Column) -> Column:
    """Dollars in free text by the two money forms, leftmost match first.

    For tables, prefer :func:`tidyreel.operators.normalize.with_money`,
    which finds the token once per row.
    """
    return money_value(money_token(text))


def collapse_ranges(text: Column) -> Column:
    """Replace the longest ``$ ... -`` span with ``$``, keeping a range's upper end."""
    return F.regexp_replace(text, _U + config.MONEY_RANGE, r"\$")


def strip_citations(text: Column) -> Column:
    """Remove ``[n]`` citation marks with the spaces after them."""
    return F.regexp_replace(text, _U + config.CITATION, "")


def budget_text(text: Column) -> Column:
    """Budget text prepared for :func:`parse_money`: ranges collapsed, marks removed."""
    return strip_citations(collapse_ranges(text))


def _month_number(name: Column) -> Column:
    pairs = [x for i, m in enumerate(config.MONTH_NAMES, 1) for x in (F.lit(m), F.lit(i))]
    return F.try_element_at(F.create_map(*pairs), name)


def date_token(text: Column) -> Column:
    """Leftmost match of the four date forms, in their tie order."""
    forms = [config.DATE_FORM_ONE, config.DATE_FORM_TWO, config.DATE_FORM_THREE, config.DATE_FORM_FOUR]
    return _first_match(text, _U + "|".join(forms))


def _build_date(year: Column, month: Column, day: Column) -> Column:
    y, m, d = year.try_cast("int"), month.try_cast("int"), day.try_cast("int")
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when(y >= 1, F.try_to_date(text, "yyyy-MM-dd"))


def date_from_token(token: Column) -> Column:
    """Calendar date of a date token; missing month or day is 1.

    ``Month DD, YYYY``, ``YYYY?MM?DD`` (any separators), ``Month YYYY`` and
    ``YYYY`` are read by position; an impossible date is NULL.
    """
    month_name = F.nullif(F.regexp_extract(token, _U + r"^([A-Z][a-z]+)\s", 1), F.lit(""))
    named_day = F.nullif(F.regexp_extract(token, _U + r"^[A-Z][a-z]+\s(\d\d),\s", 1), F.lit(""))
    named_year = F.regexp_extract(token, _U + r"(\d{4})$", 1)
    iso = token.rlike(_U + r"^\d{4}.\d\d.\d\d$")
    iso_year = F.substring(token, 1, 4)
    iso_month = F.substring(token, 6, 2)
    iso_day = F.substring(token, 9, 2)
    by_name = _build_date(named_year, _month_number(month_name),
                          F.coalesce(named_day, F.lit("1")))
    return (F.when(month_name.isNotNull(), by_name)
            .when(iso, _build_date(iso_year, iso_month, iso_day))
            .when(token.isNotNull(), _build_date(token, F.lit(1), F.lit(1))))


def parse_date(text: Column) -> Column:
    """Calendar date in free text by the four date forms."""
    return date_from_token(date_token(text))


def parse_duration(text: Column) -> Column:
    """Minutes in free text: hours with optional minutes, or minutes alone.

    Case-sensitive, leftmost match. Text without a match gives 0; NULL stays
    NULL.
    """
    pattern = _U + config.DURATION
    hours = F.regexp_extract(text, pattern, 1)
    minutes = F.regexp_extract(text, pattern, 2)
    minutes_only = F.regexp_extract(text, pattern, 3)

    def num(s: Column) -> Column:
        return F.coalesce(F.when(s.rlike(r"^\d+$"), s.try_cast("double")), F.lit(0.0))

    value = F.when(minutes_only == "m", num(hours)).otherwise(num(hours) * 60 + num(minutes))
    return F.when(text.isNotNull(), value)


def is_decimal_text(text: Column) -> Column:
    """True when text is a decimal number (sign, point, exponent allowed)."""
    return text.rlike(DECIMAL_TEXT)


def lenient_number(text: Column) -> Column:
    """Text read as a double, surrounding white space ignored; bad text is NULL."""
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def _strict(text: Column, name: str, ok: Column, value: Column, required: bool = False) -> Column:
    message = F.concat(F.lit(f"column {name}: cannot convert text '"), text, F.lit("'"))
    expr = F.when(text.isNull(), F.raise_error(F.lit(f"column {name}: required value is null"))
                  if required else F.lit(None))
    return expr.when(~ok | value.isNull(), F.raise_error(message)).otherwise(value)


def strict_long(text: Column, name: str, signed: bool = False, required: bool = False) -> Column:
    """Whole-number text as bigint; other text fails naming the column."""
    ok = text.rlike(SIGNED_DIGITS_TEXT if signed else DIGITS_TEXT)
    return _strict(text, name, ok, text.try_cast("bigint"), required).cast("bigint")


def strict_double(text: Column, name: str) -> Column:
    """Decimal text as double; other text fails naming the column."""
    return _strict(text, name, text.rlike(DECIMAL_TEXT), text.try_cast("double")).cast("double")


def strict_date(text: Column, name: str) -> Column:
    """``yyyy-MM-dd`` text as a date; other text or an impossible date fails."""
    value = F.try_to_date(text, "yyyy-MM-dd")
    ok = text.rlike(ISO_DATE_TEXT) & value.isNotNull()
    return _strict(text, name, ok, value).cast("date")


def is_real_date(text: Column) -> Column:
    """True when text is a real ``yyyy-MM-dd`` date."""
    return text.rlike(ISO_DATE_TEXT) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def flag_true(text: Column) -> Column:
    """True only for the exact text ``True``; NULL gives false."""
    return text.eqNullSafe(F.lit("True"))


def epoch_to_timestamp(seconds: Column) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of epoch seconds, independent of session zone."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def is_blank(text: Column) -> Column:
    """True when text consists only of white space (any Unicode space), or is empty."""
    return text.rlike(r"(?U)^\s*$")
