"""String helpers for names, emails and blank values. Trimming removes only spaces, not tabs or line endings."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    instr,
    length,
    lit,
    lower,
    position,
    regexp_replace,
    sha2,
    struct,
    to_json,
    translate,
    trim,
    unhex,
    when,
)


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null or empty after trimming. The result is never null."""
    return coalesce(trim(text), lit("")) == ""


def trim_or_default(text: Column | str, default: Column | str) -> Column:
    """Return the trimmed text, or `default` (a literal or a column) if it is blank."""
    trimmed = trim(text)
    return when(trimmed != "", trimmed).otherwise(default)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join first and last name with a space; return null if either is null, since a partial name is ambiguous."""
    return concat(first_name, lit(" "), last_name)


def fold_accents(text: Column) -> Column:
    """Replace accented Latin letters with their base letters."""
    latin = [chr(code) for code in range(0xC0, 0x250)]
    return translate(
        text,
        "".join(latin),
        "".join(unicodedata.normalize("NFD", letter)[0] for letter in latin),
    )


def is_valid_email(email: Column | str) -> Column:
    """Return true if the address contains a `.` somewhere after an `@`."""
    return position(lit("."), email, instr(email, "@")) > 0


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address."""
    return lower(trim(email))


def validated_email(email: Column | str) -> Column:
    """Return the normalized address if it is valid, otherwise null. No repair is attempted."""
    return when(is_valid_email(email), normalize_email(email))


def repaired_email(email: Column | str) -> Column:
    """Normalize an address and collapse consecutive dots or at signs into one. The result is not validated."""
    normalized = normalize_email(email)
    has_repeats = normalized.contains("..") | normalized.contains("@@")
    return when(has_repeats, regexp_replace(normalized, r"([.@])\1++", "$1")).otherwise(
        normalized
    )


def composite_key(*columns: Column | str) -> Column:
    """Concatenate length-prefixed values into a collision-free key; return null if any value is null."""
    return concat(
        *[part for column in columns for part in (length(column), lit(":"), column)]
    )


def fingerprint(*columns: Column | str) -> Column:
    """Hash the columns with SHA-256 to produce a compact, non-null key.

    Nulls compare equal, and are distinct from empty strings and from nulls in other positions.
    """
    return unhex(sha2(to_json(struct(*columns)), 256))
