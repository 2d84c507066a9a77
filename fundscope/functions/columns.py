"""Scalar column expressions: lenient number parsing, NULL tokens, ASCII-only case folding
and LIKE patterns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundscope.schema import NULL_TOKENS

# A plain decimal number: optional spaces and sign, digits with an optional fraction (or a
# point and digits), an optional exponent; or inf / infinity in any case.
NUMBER_PATTERN = r"^ *[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)) *\z"
# Commas that sit between two digits, as in "1,234.50".
THOUSANDS_COMMA = r"(?<=[0-9]),(?=[0-9])"
# A CSV field that opens with a quoted part; group 1 is the text inside, group 2 what follows it.
QUOTED_FIELD = r'(?s)^"((?:[^"]|"")*+)"(.*)\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str, thousands: str | None = None) -> Column:
    """Text to DOUBLE, or NULL for anything that is not a plain number.

    Spark's own cast also accepts ``1.5d``, ``2f``, hex and ``NaN``; the pattern guard
    rejects those, so only signed decimals, exponents and infinities parse. With
    ``thousands=','`` digit-group commas are removed first.
    """
    text = _col(c)
    if thousands is not None:
        if thousands != ",":
            raise ValueError("only ',' is supported as a thousands separator")
        text = F.regexp_replace(text, THOUSANDS_COMMA, "")
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


# A number whose digits before the decimal point are all split into threes, as in "1,234.50".
GROUPED_NUMBER = r"^ *[+-]?[0-9]{1,3}(?:,[0-9]{3})+(?![0-9])[^,]*\z"
# A number's digits, and its exponent if it has one.
DIGITS_AND_EXPONENT = r"^( *[+-]?[0-9.]+)(?:[eE]([+-]?[0-9]{1,9}))? *\z"


def parse_written_number(c: Column | str) -> Column:
    """As :func:`parse_number`, but reads '1,234.50' and '5.1%' too; '1,23' stays NULL."""
    text = F.regexp_replace(_col(c), r"%\z", "")
    return parse_number(F.when(text.rlike(GROUPED_NUMBER), F.replace(text, F.lit(","), F.lit(""))).otherwise(text))


def hundredfold(c: Column | str) -> Column:
    """A number's text times 100. Only the exponent changes, so the value is exact: '0.051' gives '0.051e2'."""
    text = _col(c)
    power = F.coalesce(F.regexp_extract(text, DIGITS_AND_EXPONENT, 2).try_cast("int"), F.lit(0)) + 2
    shifted = F.concat(F.regexp_extract(text, DIGITS_AND_EXPONENT, 1), F.lit("e"), power.cast("string"))
    return F.when(text.rlike(DIGITS_AND_EXPONENT), shifted).otherwise(text)


def null_token_to_null(c: Column | str) -> Column:
    """NULL when the cell is one of the feed's NULL spellings, else the text verbatim."""
    text = _col(c)
    return F.when(~text.isin(NULL_TOKENS), text)


def unquote_csv_field(c: Column) -> Column:
    """Strip the quotes of a field's quoted part and undouble its inner quotes."""
    quoted = c.rlike(QUOTED_FIELD)
    inner = F.regexp_extract(c, QUOTED_FIELD, 1)
    return F.when(quoted, F.concat(F.replace(inner, F.lit('""'), F.lit('"')), F.regexp_extract(c, QUOTED_FIELD, 2))).otherwise(c)


def trimmed(c: Column | str) -> Column:
    """Text without surrounding white space of any kind, non-breaking spaces included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def written_date(c: Column | str) -> Column:
    """Text such as 'Jan 04, 2033' or '2033-01-04' as a date; NULL if it is written otherwise or not in the calendar."""
    text = _col(c)
    month = F.lpad(((F.instr(F.lit(MONTHS), F.substring(text, 1, 3)) + 2) / 3).cast("int").cast("string"), 2, "0")
    named = F.concat_ws("-", F.substring(text, 9, 4), month, F.substring(text, 5, 2))
    iso = F.when(text.rlike(r"^[A-Z][a-z]{2} [0-9]{2}, [0-9]{4}\z"), named).when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text)
    return iso.try_cast("date")


_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def ascii_lower(c: Column | str) -> Column:
    """Lower-case the ASCII letters A-Z only; accented letters are left as they are."""
    return F.translate(_col(c), _UPPER, _LOWER)


def contains_like(c: Column | str, pattern: str) -> Column:
    """Substring match that ignores ASCII case; ``%`` and ``_`` in ``pattern`` are
    wildcards and a backslash is an ordinary character."""
    folded = pattern.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\")
    return ascii_lower(c).like(f"%{folded}%")

