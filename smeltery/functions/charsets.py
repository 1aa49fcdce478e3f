"""Charset decoding that replaces malformed bytes with U+FFFD, where Spark's `decode` would fail the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8, regexp_replace, unhex, when

CHARSETS = ("UTF-8", "ISO-8859-1", "UTF-16LE")

# Patterns for hex-encoded UTF-16LE code units.
_HIGH_SURROGATE = "..D[89AB]"
_CHARACTER = f"..(?!D[89A-F])..|{_HIGH_SURROGATE}..D[C-F]"
_UP_TO_BAD_UNIT = rf"\G((?:{_CHARACTER})*+)(?:{_HIGH_SURROGATE}..\z|....|..)"
_REPLACEMENT_UNIT = "FDFF"


def decode(content: Column, charset: Column) -> Column:
    """Decode bytes using one of the supported `CHARSETS`; return null for any other charset."""
    valid_utf16 = unhex(
        regexp_replace(F.hex(content), _UP_TO_BAD_UNIT, f"$1{_REPLACEMENT_UNIT}")
    )
    return (
        when(charset == "UTF-8", make_valid_utf8(content.cast("string")))
        .when(charset == "ISO-8859-1", F.decode(content, "ISO-8859-1"))
        .when(charset == "UTF-16LE", F.decode(valid_utf16, "UTF-16LE"))
    )
