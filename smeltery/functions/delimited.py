"""Column expressions for parsing delimited lines.

Spark's CSV parser silently accepts malformed quoting and only supports a constant dialect.
These expressions detect malformed lines and support a different dialect per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    contains,
    expr,
    format_string,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rlike,
    startswith,
    substring,
    transform,
    when,
)

# In these templates %1$s is the separator and %2$s the quote. Possessive quantifiers ensure linear-time matching.
_FIELD = "(%2$s[^%2$s]*+(?:%2$s%2$s[^%2$s]*+)*+%2$s|(?!%2$s)[^%1$s]*+)%1$s"
_LINE = rf"\A(?:{_FIELD})++\z"


def _regex_literal(character: Column) -> Column:
    return regexp_replace(character, "[^A-Za-z0-9]", r"\\$0")


class Dialect:
    """A CSV dialect: a separator and a quote character, each given as a literal or a column."""

    def __init__(self, separator: Column | str = ",", quote: Column | str = '"'):
        self.separator = lit(separator)
        self.quote = lit(quote)

    def is_valid(self) -> Column:
        """Return true if the separator and quote are distinct single characters."""
        return (
            (length(self.separator) == 1)
            & (length(self.quote) == 1)
            & (self.separator != self.quote)
        )

    def split(self, line: Column) -> Column:
        """Split a line into unquoted fields; return null if a quoted field does not end with a closing quote."""
        separator = _regex_literal(self.separator)
        quote = _regex_literal(self.quote)
        terminated = concat(line, self.separator)
        return when(~contains(line, self.quote), F.split(line, separator)).when(
            rlike(terminated, format_string(_LINE, separator, quote)),
            transform(
                regexp_extract_all(terminated, format_string(_FIELD, separator, quote)),
                self._unquote,
            ),
        )

    def _unquote(self, field: Column) -> Column:
        unquoted = replace(
            substring(field, 2, length(field) - 2), repeat(self.quote, 2), self.quote
        )
        return when(startswith(field, self.quote), unquoted).otherwise(field)


def field_at(fields: str, index: int) -> Column:
    """Return one field of a `Dialect.split` array column, or null if it is empty or the index is out of bounds."""
    return expr(f"nullif(get({fields}, {index}), '')")
