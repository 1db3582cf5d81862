"""Quality filters with cutoffs calibrated on labelled documents, using only built-in functions.

Each rule scores a document with a ratio between 0 and 1 and rejects it above a cutoff. Instead of
being hand-tuned, cutoffs come from a grid ordered from lenient to strict, and every step is tested
per stratum on the good documents of a labelled holdout set. This is "Learn then Test"
(Angelopoulos, Bates, Candès, Jordan and Lei, 2021) with exact binomial tails.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count_if,
    exp,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from samplelink.llm.arrays import indices, let, with_columns_no_inline
from samplelink.llm.bloom import split_by_bloom_filter
from samplelink.llm.cluster import join_lookup, materialize, text_or_empty
from samplelink.operators.keys import first_per_key, null_safe_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Thresholds for the base rules, which apply regardless of the labels.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

# Any sufficiently long text repeats words, so lexical diversity is measured per chunk.
CHUNK_WORDS = 400


@dataclass(frozen=True)
class QualityRule:
    """Rejects rows where SQL expression ``share`` exceeds a cutoff between 1 and ``strictest``."""

    name: str
    share: str
    strictest: float


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, greatest(n_symbols, n_words))", 0.02),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.05),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.3),
    QualityRule("repeated_words", "1 - try_divide(n_fresh_words, n_words)", 0.5),
)


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings that bound the false rejection rate.

    With probability ``confidence``, no stratum loses more than ``max_false_rejection`` of its good
    documents. The guarantee covers documents that pass the base rules and come from the same
    distribution as the labelled ones. Step 0 of the cutoff grid rejects nothing, and step ``steps``
    sets each rule to its strictest cutoff.
    """

    rules: Sequence[QualityRule] = RULES
    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    steps: int = 50
    false_rejection_cost: float = 5.0


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return the quality metrics, ``failed_rules`` and ``kept`` flag for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Labels with a null id or
    quality are ignored, and a document with conflicting labels counts as good. If a stratum has too
    few good labels to certify any step, only the base rules apply to it.

    Returns one row per input row, including duplicates and rows without an id; empty input gives
    empty output. A null or empty text has no words and fails the base rules. Null is treated as a
    regular stratum. Columns other than ``doc_id``, ``text`` and the stratum are ignored.
    """
    metrics = materialize(compute_quality_metrics(docs, config.stratum))
    return _apply_rules(metrics, calibrate_cutoffs(metrics, labels, config), config)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` keeps, with all their columns.

    The first pass calibrates the cutoffs on the labelled documents, and the second filters each row
    map-side. Text is never shuffled, regardless of the size of the corpus or the labels.
    """
    rows = _select_rule_inputs(docs, config.stratum)
    labelled_ids = labels.select(col("doc_id").cast("long"))
    holdout, _ = split_by_bloom_filter(
        rows, labelled_ids, ["doc_id"], labelled_ids.count()
    )
    cutoffs = calibrate_cutoffs(_add_metrics(holdout).drop("row"), labels, config)
    return (
        _apply_rules(_add_metrics(rows), cutoffs, config).filter("kept").select("row.*")
    )


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the counts used by the rules over each full text, without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds; lines without a word are ignored.
    ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts words
    covered by a window of ``WINDOW_WORDS`` words that occurs more than once in the text.
    ``n_fresh_words`` sums the distinct word counts of consecutive chunks of ``CHUNK_WORDS`` words.
    """
    return _add_metrics(_select_rule_inputs(docs, stratum)).drop("row")


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, config: RiskControl
) -> DataFrame:
    """Select the ``step`` and ``cutoffs`` for each stratum, with the supporting statistics.

    A step is certified if a binomial test shows its false rejection rate to be below
    ``max_false_rejection``. The significance level is Bonferroni-corrected across strata. Within a
    stratum, a stricter step rejects everything a more lenient one does, so fixed-sequence testing
    needs no further correction. The selected step is the certified one that maximizes the bad
    documents rejected minus ``false_rejection_cost`` per good document rejected; ties go to the
    most lenient. ``risk_bound`` is its Clopper-Pearson upper bound.
    """
    doc_labels = labels.select(col("doc_id").cast("long"), "quality").dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(
        (F.max("quality") > 0).alias("is_good")
    )
    sentinel_step = lit(config.steps + 1)
    first_step = least(
        sentinel_step, *(_first_rejecting_step(rule, config) for rule in config.rules)
    )
    eligible = metrics.filter("NOT base_failed AND doc_id IS NOT NULL")
    holdout = (
        null_safe_join(
            eligible.withColumn("step", first_step), doc_labels, ["doc_id"], "inner"
        )
        .groupBy("doc_id", "stratum", "is_good")
        .agg(F.min("step").alias("step"))
    )
    step_counts = materialize(
        holdout.groupBy("stratum", "step").agg(
            count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad")
        )
    )
    alpha = (1 - config.confidence) / max(
        step_counts.select("stratum").distinct().count(), 1
    )

    stratum_window = Window.partitionBy("stratum")
    cumulative_counts = step_counts.select(
        "stratum",
        "step",
        F.sum("good").over(stratum_window).alias("n_good"),
        F.sum("good").over(stratum_window.orderBy("step")).alias("good_rejected"),
        F.sum("bad").over(stratum_window).alias("n_bad"),
        F.sum("bad").over(stratum_window.orderBy("step")).alias("bad_rejected"),
    )
    rejected = col("good_rejected")
    trials = col("n_good")
    max_rate = lit(config.max_false_rejection)
    p_value = when(
        rejected < max_rate * trials, binomial_cdf(rejected, trials, max_rate)
    )
    benefit = f"bad_rejected - {config.false_rejection_cost} * good_rejected"
    certified = (
        cumulative_counts.filter(f"step <= {config.steps} AND {benefit} > 0")
        .withColumn("p_value", p_value)
        .filter(col("p_value") <= alpha)
    )
    best_steps = first_per_key(certified, ["stratum"], [f"-({benefit})", "step"])
    cutoffs = [
        (1 - col("step") * (1 - rule.strictest) / config.steps).alias(rule.name)
        for rule in config.rules
    ]
    return best_steps.withColumns(
        {
            "risk_bound": binomial_upper_bound(rejected, trials, alpha),
            "cutoffs": struct(*cutoffs),
        }
    )


def binomial_cdf(events: Column, trials: Column, rate: Column) -> Column:
    """Return the exact probability of at most ``events`` in ``trials``, summed in log space."""

    def add_term(state: Column, count: Column) -> Column:
        def update_state(log_term: Column) -> Column:
            log_total = greatest(log_term, state.total) + log1p(
                exp(-F.abs(log_term - state.total))
            )
            return struct(log_term.alias("term"), log_total.alias("total"))

        return let(
            state.term + log((trials - count + 1) / count * rate / (1 - rate)),
            update_state,
        )

    log_prob_zero = trials * log1p(-rate)
    initial = struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return aggregate(
        indices(1, events + 1), initial, add_term, lambda state: exp(state.total)
    )


def binomial_upper_bound(events: Column, trials: Column, alpha: float) -> Column:
    """Find the lowest rate at which the binomial CDF is at most ``alpha``, by bisection."""

    def bisect(bound: Column, bit: Column) -> Column:
        candidate = bound - F.pow(lit(0.5), bit)
        return when(
            binomial_cdf(events, trials, candidate) <= alpha, candidate
        ).otherwise(bound)

    return aggregate(sequence(lit(1), lit(30)), lit(1.0), bisect)


def _select_rule_inputs(docs: DataFrame, stratum: str) -> DataFrame:
    """Select the rule inputs, nesting the original columns in ``row`` to avoid name collisions."""
    rows = docs.select(
        struct("*").alias("row"), col("doc_id").cast("long"), text_or_empty()
    )
    # Constant-folding the stratum would leave the cutoffs join without a join key.
    return with_columns_no_inline(rows, stratum=col("row")[stratum].cast("string"))


def _add_metrics(rows: DataFrame) -> DataFrame:
    rows = with_columns_no_inline(
        rows,
        words=regexp_extract_all("text", lit(WORD_PATTERN), 0),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_fresh_words": _count_novel_words(col("words")),
    }
    rows = with_columns_no_inline(
        rows, **{name: count.cast("long") for name, count in counts.items()}
    )
    return rows.drop("text", "words", "lines").withColumn(
        "base_failed",
        expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
    )


def _apply_rules(
    metrics: DataFrame, cutoffs: DataFrame, config: RiskControl
) -> DataFrame:
    step = zeroifnull("step")
    failed = [
        when(_first_rejecting_step(rule, config) <= step, rule.name)
        for rule in config.rules
    ]
    return (
        join_lookup(
            metrics, materialize(cutoffs.select("stratum", "step")), ["stratum"]
        )
        .withColumn("failed_rules", array_compact(array(*failed)))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop("step")
    )


def _first_rejecting_step(rule: QualityRule, config: RiskControl) -> Column:
    """Return the most lenient step at which ``rule`` rejects a document."""
    margin = greatest(1 - zeroifnull(expr(rule.share)), lit(0))
    return floor(margin * config.steps / (1 - rule.strictest)) + 1


def _count_novel_words(words: Column) -> Column:
    def add_chunk(total: Column, start: Column) -> Column:
        positions = indices(start, least(start + CHUNK_WORDS, size(words)))
        return total + size(array_distinct(transform(positions, lambda i: words[i])))

    return aggregate(indices(0, size(words), CHUNK_WORDS), lit(0), add_chunk)


def _hash_windows(words: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` words to 64 bits by combining two half-width hashes."""
    if width == 1:
        return words

    def combine_halves(hashes: Column) -> Column:
        count = greatest(size(hashes) - width // 2, lit(0))
        left_hashes = F.slice(hashes, 1, count)
        right_hashes = F.slice(hashes, width // 2 + 1, count)
        return zip_with(
            left_hashes, right_hashes, lambda left, right: xxhash64(left, right)
        )

    return let(_hash_windows(words, width - width // 2), combine_halves)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes duplicates adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = get(sorted_windows, i - 1)
            after = get(sorted_windows, i + 1)
            return (entry.window == before.window) | (entry.window == after.window)

        return sort_array(F.filter(sorted_windows, is_duplicate).first)

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def count_repeats(windows: Column) -> Column:
        indexed_windows = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("first")),
        )
        return when(
            size(array_distinct(windows)) < size(windows),
            let(
                let(sort_array(indexed_windows), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    return let(_hash_windows(words, WINDOW_WORDS), count_repeats)
