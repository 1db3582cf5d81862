"""Row-level cleaning of vial tables: placeholder ids, id lists, whitespace and missing times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lower, when

from samplelink.functions.clock import time_in_parentheses
from samplelink.functions.text import WHITESPACE, clean_field, trim_blanks

# Substring that identifies placeholder ids such as "No vial", "NONE" and "unknown".
PLACEHOLDER = "no"


def is_placeholder(vial_id: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Return whether an id is null or contains ``placeholder``, ignoring case."""
    return vial_id.isNull() | lower(vial_id).contains(placeholder.lower())


def split_id_lists(df: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Drop placeholders, then explode comma-separated ids into rows numbered by ``vial_number``.

    Only list elements are trimmed; an id without a comma is left unchanged.
    """
    vial_id = col("vial_id")
    exploded_id = when(
        vial_id.contains(","), trim_blanks("_piece", WHITESPACE)
    ).otherwise(vial_id)
    return (
        df.filter(~is_placeholder(vial_id, placeholder))
        .selectExpr("*", "posexplode(split(vial_id, ',')) AS (_position, _piece)")
        .withColumns({"vial_id": exploded_id, "vial_number": expr("_position + 1")})
        .drop("_position", "_piece")
    )


def normalize_text(vials: DataFrame) -> DataFrame:
    """Trim ``vial_id`` and ``comments``, and convert empty strings and ``NA`` to null.

    The CSV reader for vial lists does the same, so results do not depend on the input format.
    """
    return vials.withColumns(
        {name: clean_field(name) for name in ("vial_id", "comments")}
    )


def backfill_times(vials: DataFrame) -> DataFrame:
    """Fill missing times from parenthesized times in the comments, and set ``time_guessed``."""
    updated_columns = {
        "sample_time": coalesce("sample_time", "_guess"),
        "time_guessed": isnotnull("_guess"),
    }
    inferred_time = when(isnull("sample_time"), time_in_parentheses("comments"))
    return (
        vials.withColumn("_guess", inferred_time)
        .withColumns(updated_columns)
        .drop("_guess")
    )
