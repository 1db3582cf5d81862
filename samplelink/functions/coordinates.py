"""Normalize trapping grid coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, concat, lit, regexp_replace, substr, when

from samplelink.functions.text import trim_blanks

NUMBER_PATTERN = r"\A-?[0-9]{1,9}(\.[0-9]+)?\z"
STAKE_LABEL_PATTERN = r"\A[A-Za-z](\.[0-9]+)?\z"


def grid_coordinate(text: Column | str) -> Column:
    """Normalize a number or stake label to the database's one-decimal format.

    A stake letter maps to its position in the alphabet, so ``B.5`` becomes ``2.5``. Rounding is
    half-even. Returns null if the integer part exceeds nine digits, before or after rounding.
    """
    text = trim_blanks(text)
    letter_position = (F.ascii(text) % 32).cast("string")
    number = when(text.rlike(NUMBER_PATTERN), text).when(
        text.rlike(STAKE_LABEL_PATTERN), concat(letter_position, substr(text, lit(2)))
    )
    # Rounding depends only on the first two decimals and the next nonzero digit, so drop the rest.
    truncated = regexp_replace(number, r"(\.[0-9]{2})0*([1-9]?)[0-9]*", "$1$2")
    rounded = bround(truncated.try_cast("decimal(13,3)"), 1)
    return rounded.try_cast("decimal(10,1)").cast("string")
