"""Parse numbers from strings.

Input is validated with a regex before each cast, since Spark also accepts ``12d`` or ``NaN``.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, when
from pyspark.sql.types import DataType

from samplelink.functions.text import full_match_or_null

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def whole_number(text: Column | str, kind: DataType | str = "int") -> Column:
    """Parse an optionally signed integer as type ``kind``, returning null on overflow."""
    return full_match_or_null(text, INTEGER_PATTERN).try_cast(kind)


def decimal_number(text: Column | str) -> Column:
    """Parse a finite double with an optional sign, fraction and exponent."""
    number = full_match_or_null(text, DECIMAL_PATTERN).try_cast("double")
    return when(F.abs(number) < math.inf, number)


def parse_truncated_int(text: Column | str) -> Column:
    """A decimal number cut toward zero, if that fits 32 bits.

    Digits from the sixteenth significant one on could only make a double round upwards, so those
    of the fraction are cut off as text.
    """
    excess_digits_pattern = (
        r"\A([+-]?0*+(?:\.0*+[0-9]{15}|(?=[0-9]{1,15}\.)[0-9.]{16}))[0-9]+"
    )
    number = regexp_replace(
        full_match_or_null(text, DECIMAL_PATTERN), excess_digits_pattern, "$1"
    )
    return number.try_cast("double").try_cast("int")
