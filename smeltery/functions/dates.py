"""Date parsing that is independent of the session time zone and time parser policy."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    lit,
    regexp_replace,
    split,
    substring,
    trim,
    trunc,
    upper,
    when,
)

MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC"

_YEAR = r"(?!0000)(\d{4})"
_ISO = rf"\A{_YEAR}-\d\d-\d\d(?:T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_MONTH_FIRST = rf"\A(\d\d?)/(\d\d?)/{_YEAR}\z"
_NAMED_MONTH = rf"\A\d\d-[A-Za-z]{{3}}-{_YEAR}\z"


def parse_date(text: Column | str) -> Column:
    """Parse a date formatted as `2024-03-07`, `2024-03-07T10:15:00`, `3/7/2024` or `07-Mar-2024`.

    Return null for anything else, including values a plain cast accepts: a bare year, or a date with trailing text.
    """
    text = trim(text)
    month = array_position(split(lit(MONTHS), " "), upper(substring(text, 4, 3)))
    named_month_date = concat_ws(
        "-", substring(text, 8, 4), month.cast("string"), substring(text, 1, 2)
    )
    return (
        when(text.rlike(_ISO), substring(text, 1, 10))
        .when(text.rlike(_MONTH_FIRST), regexp_replace(text, _MONTH_FIRST, "$3-$1-$2"))
        .when(text.rlike(_NAMED_MONTH), named_month_date)
        .try_cast("date")
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def date_literal(iso_text: str) -> Column:
    """Create a date literal from an ISO string."""
    return lit(iso_text).cast("date")


def timestamp_ntz_literal(iso_text: str) -> Column:
    """Create a timestamp literal without a time zone from an ISO string."""
    return lit(iso_text).cast("timestamp_ntz")
