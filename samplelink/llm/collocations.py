"""The phrases whose words occur together far more often than chance would have it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from samplelink.llm.cluster import join_lookup, get_shuffle_partitions
from samplelink.llm.phrase_counts import PhraseCountConfig, PhraseCounts, count_phrases
from samplelink.operators.keys import null_safe_join

SCORE_SCALE = 1000

# How many lists of best phrases one task merges at most.
RANKING_FAN_IN = 256


def mine_collocations(
    docs: DataFrame,
    counting: PhraseCountConfig = PhraseCountConfig(),
    top: int = 2000,
    covered_percent: int = 100,
) -> DataFrame:
    """Each language's ``top`` rows of ``score_phrases``, with their ``rank`` from 1.

    Ties go to the more frequent phrase, and then to the earlier one in UTF-8. A language without a
    frequent phrase has no rows, and neither has an empty table. ``count_phrases`` says how texts,
    nulls, repeated rows and other columns are read.
    """
    scored = score_phrases(count_phrases(docs, counting), covered_percent)
    order = desc("score"), desc("a"), asc("phrase")

    def best(rows: DataFrame, *within: Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy("lang", *within).orderBy(*order))
        return rows.withColumn("rank", rank.cast("long")).filter(col("rank") <= top)

    # One language may have most phrases, so they are ranked in lanes first.
    lanes = get_shuffle_partitions(docs.sparkSession)
    while lanes > 1:
        scored = best(scored, pmod(xxhash64("phrase"), lit(lanes)))
        lanes = -(-lanes // RANKING_FAN_IN)
    return best(scored).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def score_phrases(counts: PhraseCounts, covered_percent: int = 100) -> DataFrame:
    """Score each phrase of several words by its weakest cut, in exact arithmetic.

    A phrase occurs ``a`` times among the ``n`` words of its language, and its parts left and right
    of a cut occur ``l`` and ``r`` times. The ``score`` is ``1000 * a * n / (l * r)``, rounded down,
    so 1000 is what chance gives. Of equally weak cuts the first counts. A phrase is left out if a
    longer frequent one contains it and has ``covered_percent`` of its occurrences.
    """
    phrases = counts.phrases.filter(col("phrase").contains(" ")).selectExpr(
        "lang", "phrase", "count AS a", "size(split(phrase, ' ')) AS size"
    )
    # Whatever a longer phrase covers, its part with just one more word covers too.
    shorter = (
        "substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size)"
    )
    covers = (
        phrases.filter("size > 2")
        .selectExpr("lang", f"explode(array({shorter})) AS phrase", "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("covered"))
    )
    is_free = f"covered IS NULL OR 100BD * covered < {covered_percent}BD * a"
    cuts = (
        phrases.join(covers, ["lang", "phrase"], "left")
        .filter(is_free)
        .selectExpr("*", "explode(sequence(1, size - 1)) AS cut")
    )
    for side, words in [("l", "cut"), ("r", "cut - size")]:
        parts = counts.phrases.selectExpr("lang", "phrase AS part", f"count AS {side}")
        cuts = cuts.withColumn("part", expr(f"substring_index(phrase, ' ', {words})"))
        cuts = null_safe_join(cuts, parts, ["lang", "part"], "inner")
    cuts = join_lookup(
        cuts, counts.totals.selectExpr("lang", "n_words AS n"), ["lang"], "inner"
    )
    score = expr(f"({SCORE_SCALE}BD * a * n) div (1BD * l * r) AS score")
    weakest = F.min(struct(score, "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(weakest)
    return scored.select("lang", "phrase", "a", "n", "weakest.*")
