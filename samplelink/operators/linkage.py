"""Link samples to captures using progressively looser join keys, then ordered tie-breakers.

A link decision never requires materializing sample-candidate pairs. It only needs the number of
captures that share a key, how many of those pass each tie-breaker, and the lowest capture id among
them. Captures are therefore pre-aggregated and the samples are joined to those aggregates. The cost
is linear in samples plus captures, even when a single hot key (such as two missing tags) covers a
large share of both.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from samplelink.functions.dates import in_years
from samplelink.functions.text import sql_text
from samplelink.operators.keys import (
    null_safe_join,
    masked_key,
    bloom_might_contain,
    skew_join,
    prefilter,
)
from samplelink.operators.stacking import stack
from samplelink.workspace import checkpoint_to_table

DECISION_COLUMNS = (
    "match_rule",
    "match_tier",
    "candidate_count",
    "capture_id",
    "subject_id",
)

# Capture columns are renamed to match the sample schema before comparison.
CAPTURE_TO_SAMPLE_COLUMNS = {"capture_date": "sample_date", "wgt": "weight"}

_TIE_BREAK_COLUMNS = (
    "test_number",
    "passed_count",
    "passed_capture_id",
    "passed_subject_id",
)


@dataclass(frozen=True)
class TieBreaker:
    """A test that resolves a sample when exactly one of its candidates passes.

    A candidate passes if it equals the sample on all ``equal`` columns and its comments do not
    match the regex ``comments_without``. Unlike join keys, these comparisons are not null-safe:
    a null always fails.
    """

    name: str
    equal: tuple[str, ...] = ()
    comments_without: str | None = None
    first_tier_only: bool = False

    def admits(self) -> Column:
        """Return the part of the predicate that depends only on ``capture`` and ``match_tier``."""
        conditions = [f"capture.{name} IS NOT NULL" for name in self.equal]
        if self.first_tier_only:
            conditions.append("match_tier = 1")
        is_eligible = expr(" AND ".join(conditions) or "true")
        if self.comments_without:
            is_eligible &= ~col("capture.comments").rlike(self.comments_without)
        return is_eligible

    def passed(self) -> Column:
        """Return the full predicate for a row of ``Linker.candidates``. It is never null."""
        columns_match = (
            " AND ".join(f"capture.{name} = {name}" for name in self.equal) or "true"
        )
        return (self.admits() & expr(columns_match)).eqNullSafe(True)


@dataclass(frozen=True)
class LinkRules:
    """Rules for linking the samples of one layout to captures.

    A sample's candidates are the captures in ``years`` that have a subject and match it on the
    blocking key ``block`` and on the first of ``tiers`` that yields any match. These comparisons
    are null-safe. ``tie_breakers`` are tried in order, each against all candidates. If none
    resolves the tie, ``fallback`` picks the lowest capture id; without it the sample stays
    unlinked.
    """

    years: tuple[int, ...]
    block: tuple[str, ...]
    tiers: tuple[tuple[str, ...], ...]
    tie_breakers: tuple[TieBreaker, ...] = ()
    fallback: bool = False
    capture_filter: str = "true"


def get_linkable_captures(captures: DataFrame) -> DataFrame:
    """Return the captures that have a subject, with columns renamed to match the sample schema."""
    return captures.filter("subject_id IS NOT NULL").withColumnsRenamed(
        CAPTURE_TO_SAMPLE_COLUMNS
    )


def filter_to_sample_days(captures: DataFrame, samples: DataFrame) -> DataFrame:
    """Prefilter captures to the grids and dates in ``samples``, to link a small batch cheaply."""
    sample_days = samples.selectExpr("grid", "sample_date AS capture_date")
    return prefilter(captures, sample_days, sample_days.columns)


def count_and_min_aggs(count_alias: str, prefix: str = "") -> list[Column]:
    """Return aggregates for a group's row count, lowest capture id and that capture's subject."""
    return [
        expr(f"count(*) AS {count_alias}"),
        expr(f"min(capture_id) AS {prefix}capture_id"),
        expr(f"min_by(subject_id, capture_id) AS {prefix}subject_id"),
    ]


class Linker:
    """Links samples of multiple layouts to one captures table, sharing shuffles across layouts.

    ``rules`` is keyed by the values of the samples' ``layout`` column. ``sample_key`` names the
    columns that identify a sample within its layout. All sample columns are passed through.
    """

    def __init__(
        self,
        captures: DataFrame,
        rules: Mapping[str, LinkRules],
        sample_key: Sequence[str] = ("sample_id",),
    ):
        self.captures = captures
        self.rules = rules
        self.sample_key = ("layout", *sample_key)
        self.years = [year for rule in rules.values() for year in rule.years]
        self._tiers = [
            (layout, rule.block + tier)
            for layout, rule in rules.items()
            for tier in rule.tiers
        ]
        self._tests = [
            (layout, test)
            for layout, rule in rules.items()
            for test in rule.tie_breakers
        ]

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Explode each row over the tiers of its layout, adding ``match_tier`` and ``link_key``."""
        tier_indices = posexplode(_layout_step_indices(self._tiers)).alias(
            "match_tier", "key_number"
        )
        link_key = masked_key("key_number", [columns for _, columns in self._tiers])
        return (
            df.select("*", tier_indices)
            .withColumns({"match_tier": expr("match_tier + 1"), "link_key": link_key})
            .drop("key_number")
        )

    @cached_property
    def pool(self) -> DataFrame:
        """One row per eligible capture and link key, with its columns in the ``capture`` struct."""
        layouts = [
            when(
                in_years("sample_date", rule.years) & expr(rule.capture_filter), layout
            )
            for layout, rule in self.rules.items()
        ]
        eligible_captures = (
            get_linkable_captures(self.captures)
            .filter(in_years("sample_date", self.years))
            .withColumn("capture", struct("*"))
            .withColumn("layout", explode(array(layouts)))
        )
        return self.with_keys(eligible_captures).select(
            "layout", "match_tier", "link_key", "capture_id", "subject_id", "capture"
        )

    @cached_property
    def key_counts(self) -> DataFrame:
        """The ``candidate_count`` and lowest-id capture for each ``link_key``."""
        return self.pool.groupBy("link_key").agg(*count_and_min_aggs("candidate_count"))

    def over(self, captures: DataFrame) -> "Linker":
        """Return a linker with the same rules over a small set of ``captures``, computed once."""
        season_captures = checkpoint_to_table(
            captures.filter(in_years("capture_date", self.years))
        )
        return Linker(season_captures, self.rules, self.sample_key[1:])

    def limited_to(self, keyed_df: DataFrame) -> "Linker":
        """Return an equivalent linker restricted to the ``link_key`` values in ``keyed_df``.

        The captures are scanned once here, and all later passes read the checkpointed candidates.
        """
        limited_linker = Linker(self.captures, self.rules, self.sample_key[1:])
        limited_linker.pool = checkpoint_to_table(
            prefilter(self.pool, keyed_df, ["link_key"])
        )
        return limited_linker

    def within_reach(self, samples: DataFrame) -> DataFrame:
        """Prefilter ``samples`` to those that share a key with a capture, one row per shared key.

        False positives may remain. The captures should be few and cheap to read.
        """
        return prefilter(self.with_keys(samples), self.pool, ["link_key"]).select(
            *samples.columns
        )

    def search(self, samples: DataFrame, from_tier: int = 1) -> DataFrame:
        """Add ``link_key``, ``match_tier``, ``candidate_count`` and the lowest-id candidate.

        All tiers from ``from_tier`` on are tried at once. ``samples`` should be cheap to read.
        """
        return self._strictest(self._try_keys(samples, f"match_tier >= {from_tier}"))

    def stored_search(self, samples: DataFrame) -> DataFrame:
        """Run ``search`` in two checkpointed passes, for a result that is read more than once.

        A sample that matches on its strictest key is shuffled once instead of twice per tier. Only
        the remaining samples and their candidate captures are exploded over the looser keys.
        """
        results = first_pass = checkpoint_to_table(
            self._try_keys(samples, "match_tier = 1")
        )
        if tiered_layouts := [
            layout for layout, rule in self.rules.items() if len(rule.tiers) > 1
        ]:
            needs_second_pass = col("layout").isin(tiered_layouts) & expr(
                "candidate_count = 0"
            )
            second_pass = self.search(
                first_pass.filter(needs_second_pass).select(*samples.columns),
                from_tier=2,
            )
            results = stack(
                [
                    first_pass.filter(~needs_second_pass),
                    checkpoint_to_table(second_pass),
                ]
            )
        duplicate_keys = (
            first_pass.groupBy(*self.sample_key).count().filter("count > 1")
        )
        return (
            results
            if duplicate_keys.isEmpty()
            else checkpoint_to_table(self._strictest(results))
        )

    def decide(self, samples: DataFrame, *, used_once: bool = False) -> DataFrame:
        """Add ``DECISION_COLUMNS`` to each sample.

        For a linked sample, ``match_rule`` is ``unique``, a tie-breaker's name or ``fallback``. For
        an unlinked one, it is ``unmatched`` if there are no candidates, ``pruned`` if none passed
        the tie-breakers, and ``violation`` if several remain. Only the few samples with multiple
        candidates go through the tie-breakers. The result is stored in a columnar format, so each
        consumer reads only the columns it needs. With ``used_once``, tie-breaking is evaluated
        lazily instead of being checkpointed.
        """
        search_results = self.stored_search(samples)
        unambiguous = search_results.filter("candidate_count <= 1").selectExpr(
            "*", "IF(candidate_count = 1, 'unique', 'unmatched') AS match_rule"
        )
        ambiguous = self._break_ties(search_results.filter("candidate_count > 1"))
        return stack(
            [unambiguous, ambiguous if used_once else checkpoint_to_table(ambiguous)]
        )

    def revise(
        self, samples: DataFrame, decisions: DataFrame, changed_captures: DataFrame
    ) -> DataFrame:
        """Incrementally update the ``decisions`` for ``samples`` after some captures have changed.

        ``changed_captures`` holds both the old and new versions of those captures. A sample that
        shares no key with any of them keeps its decision. The result is meant to be read once.
        """
        affected_samples = self.over(changed_captures).within_reach(samples)
        affected_keys = checkpoint_to_table(affected_samples.select(*self.sample_key))
        # Filter by id to keep all rows of a duplicated id together, since they yield one decision.
        may_change = bloom_might_contain(
            samples, affected_keys, self.sample_key, affected_keys.count()
        )
        to_relink = checkpoint_to_table(samples.filter(may_change))
        revised = self.limited_to(self.with_keys(to_relink)).decide(
            to_relink, used_once=True
        )
        return stack([decisions.filter(~may_change), revised])

    def candidates(self, search_results: DataFrame) -> DataFrame:
        """Join checkpointed output of ``search`` or ``decide`` to each sample's candidates.

        ``capture_id``, ``subject_id`` and ``capture`` describe the candidate; the capture chosen
        for the sample becomes ``chosen_id``. Filter the samples first to avoid unneeded pairs.
        """
        samples = (
            search_results.filter("candidate_count > 0")
            .withColumnRenamed("capture_id", "chosen_id")
            .drop("subject_id")
        )
        pool = prefilter(self.pool, samples, ["link_key"]).drop("layout", "match_tier")
        return skew_join(samples, pool, ["link_key"], self.sample_key)

    def violations(self, decisions: DataFrame) -> DataFrame:
        """Return the remaining candidates of each sample that violates the at-most-one constraint.

        Captures are filtered before the join, so only pairs in the result are generated.
        """
        samples = decisions.filter("match_rule = 'violation'").select(
            *self.sample_key,
            "link_key",
            self._test_key(),
            expr("coalesce(passed_count, candidate_count) AS remaining_count"),
        )
        pairs = skew_join(
            samples, self._admitted(samples), ["link_key", "test_key"], self.sample_key
        )
        return pairs.select(
            *self.sample_key, "capture_id", "subject_id", "remaining_count"
        )

    def _try_keys(self, samples: DataFrame, tier_filter: str) -> DataFrame:
        """Explode samples over the tiers matching the SQL ``tier_filter`` and count candidates."""
        keyed_samples = self.with_keys(samples).filter(tier_filter)
        candidate_counts = (
            prefilter(self.pool.filter(tier_filter), keyed_samples, ["link_key"])
            .groupBy("link_key")
            .agg(*count_and_min_aggs("candidate_count"))
        )
        return null_safe_join(
            keyed_samples, candidate_counts, ["link_key"]
        ).withColumns(
            {
                "match_tier": expr("IF(candidate_count > 0, match_tier, NULL)"),
                "candidate_count": expr("coalesce(candidate_count, 0)"),
            }
        )

    def _strictest(self, tier_results: DataFrame) -> DataFrame:
        return self._first_per_sample(
            tier_results, "candidate_count = 0, link_key.key_number"
        )

    def _break_ties(self, ambiguous: DataFrame) -> DataFrame:
        """Resolve samples with multiple candidates, listing each test's pick in ``singled_out``."""
        test_results = self._run_tests(ambiguous).selectExpr(
            *self.sample_key,
            *_TIE_BREAK_COLUMNS,
            "collect_list(IF(passed_count = 1, passed_capture_id, NULL)) "
            f"OVER (PARTITION BY {', '.join(self.sample_key)}) AS singled_out",
        )
        best_results = self._first_per_sample(
            test_results, "passed_count = 1 DESC NULLS LAST, test_number"
        )
        test_names = lit([test.name for _, test in self._tests])
        fallback_layouts = [
            layout for layout, rule in self.rules.items() if rule.fallback
        ]
        match_rule = (
            when(expr("passed_count = 1"), get(test_names, "test_number"))
            .when(col("layout").isin(fallback_layouts), "fallback")
            .when(expr("test_number IS NOT NULL AND passed_count IS NULL"), "pruned")
            .otherwise("violation")
        )
        chosen_ids = {
            name: expr(
                f"CASE WHEN passed_count = 1 THEN passed_{name} "
                f"WHEN match_rule = 'fallback' THEN {name} END"
            )
            for name in ("capture_id", "subject_id")
        }
        return (
            null_safe_join(ambiguous, best_results, self.sample_key)
            .withColumn("match_rule", match_rule)
            .withColumns(chosen_ids)
            .drop("passed_capture_id", "passed_subject_id")
        )

    def _run_tests(self, ambiguous: DataFrame) -> DataFrame:
        """Explode samples per tie-breaker, adding the count and lowest id of passing candidates."""
        if not self._tests:
            return ambiguous.withColumns(
                dict.fromkeys(_TIE_BREAK_COLUMNS, lit(None).cast("int"))
            )
        passed_counts = (
            self._admitted(ambiguous)
            .filter("test_key.test_number IS NOT NULL")
            .groupBy("link_key", "test_key")
            .agg(*count_and_min_aggs("passed_count", "passed_"))
        )
        sample_tests = ambiguous.withColumn("test_number", self._test_numbers())
        keyed_tests = sample_tests.select("*", self._test_key())
        return null_safe_join(
            keyed_tests, passed_counts, ["link_key", "test_key"]
        ).drop("test_key")

    def _admitted(self, samples: DataFrame) -> DataFrame:
        """Return the candidates of ``samples``, once per ``test_key`` they are eligible for.

        In a layout without tie-breakers, all candidates are eligible and have a null test number.
        """
        is_eligible = _select_by_index(
            "test_number", [test.admits() for _, test in self._tests]
        )
        return (
            prefilter(self.pool, samples, ["link_key"])
            .withColumn("test_number", self._test_numbers())
            .filter(isnull("test_number") | is_eligible)
            .select("link_key", "test_number", "capture.*")
            .select("link_key", self._test_key(), "capture_id", "subject_id")
        )

    def _test_numbers(self) -> Column:
        if not self._tests:
            return lit(None).cast("int")
        return explode_outer(_layout_step_indices(self._tests))

    def _test_key(self) -> Column:
        return masked_key("test_number", [test.equal for _, test in self._tests]).alias(
            "test_key"
        )

    def _first_per_sample(self, df: DataFrame, order_by: str) -> DataFrame:
        """Return the first row per sample, ordered by the SQL ``order_by``.

        A window is safe from skew here: a sample has at most one row per tier or tie-breaker.
        """
        window = f"PARTITION BY {', '.join(self.sample_key)} ORDER BY {order_by}"
        ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS _rank")
        return ranked.filter("_rank = 1").drop("_rank")


def _layout_step_indices(steps: Sequence[tuple[str, object]]) -> Column:
    """Return the indices of the (layout, step) pairs in ``steps`` that match the row's layout."""
    indices = {}
    for index, (layout, _) in enumerate(steps):
        indices.setdefault(sql_text(layout), []).append(str(index))
    cases = [
        f"WHEN {layout} THEN array({', '.join(indices[layout])})" for layout in indices
    ]
    return expr(f"CASE layout {' '.join(cases)} END")


def _select_by_index(selector: str, values: Sequence[Column]) -> Column:
    """Return the value indexed by the ``selector`` column, without evaluating the others."""
    cases = [
        when(expr(f"{selector} = {index}"), value) for index, value in enumerate(values)
    ]
    return coalesce(*cases, lit(None))
