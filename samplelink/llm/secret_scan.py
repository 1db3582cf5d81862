"""Find and redact credentials with a trigram index, using only built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    greatest,
    inline_outer,
    isnull,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from samplelink.llm.arrays import (
    chunked_substring,
    let,
    pieces,
    exclusive_scan,
    with_columns_no_inline,
)
from samplelink.llm.cluster import join_lookup, materialize, text_or_empty
from samplelink.llm.trigrams import build_index, search_index, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """Detects secrets as the leftmost non-overlapping matches of the Java regex ``pattern``.

    The secret is capture ``group``, which must end where the match ends. Matches whose secret is
    shorter than ``min_length`` are dropped. The pattern must not match the empty string. A span
    covers only the secret, unless ``whole_match`` extends it to the prefix, such as the key name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Match a private key through its END line, regardless of any quoting or escaping in between.
_KEY_LABEL_PATTERN = r"[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY_PATTERN = (
    rf"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_KEY_LABEL_PATTERN}"
)

# If the END line is missing, match header lines and Base64 up to the first word of ordinary prose.
_BASE64_CHAR_PATTERN = r"(?:[A-Za-z0-9+/=]|\\++(?:/|u00[23][BDFbdf]))"
_LINE_SEPARATOR_PATTERN = r"""(?:\\++[nrt\r\n]|<br ?/?>|\+\s|[\s"',>#*])*+"""
_KEY_LINE_PATTERNS = (
    r"(?:Proc-Type|DEK-Info): ?[\w,-]*+",
    r"""(?:Version|Comment): [^\r\n\\"]*+""",
    rf"{_BASE64_CHAR_PATTERN}{{16,}}+",
    rf"{_BASE64_CHAR_PATTERN}++(?![^\r\n\\])",
    rf"(?![A-Z]?[a-z]*+(?!{_BASE64_CHAR_PATTERN})){_BASE64_CHAR_PATTERN}++",
)
_TRUNCATED_KEY_PATTERN = (
    f"(?:{_LINE_SEPARATOR_PATTERN}(?:{'|'.join(_KEY_LINE_PATTERNS)}))*+"
)

# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL_PATTERN}(?:{_COMPLETE_KEY_PATTERN}|{_TRUNCATED_KEY_PATTERN})",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)\bauthorization: ?bearer ([A-Za-z0-9._~+/=-]{16,})", group=1
    ),
    SecretRule(
        "url_password", r"://[\w.%-]{1,64}:([\w.%!$*+=~-]{3,128})(?=@)", group=1
    ),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of all secrets in its full ``text``.

    A span has ``kind``, ``start`` and ``end``, as zero-based code point offsets with an exclusive
    end. Spans are sorted by start, then by rule order; spans from different rules may overlap.

    A rule runs only on documents that match its trigram query in ``index``, which is built from
    ``docs`` unless a precomputed one is given. A rule without required trigrams runs on all
    documents, and all rules run on rows without an id. Returns one row per input row, including
    duplicates; empty input gives empty output. Null and empty texts have no spans. Other columns
    are ignored.
    """
    return _with_spans(docs, rules, index).select("doc_id", "spans")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    marker: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret found by ``find_secrets`` with ``marker``, keeping all rows and columns.

    Overlapping spans share one marker. ``length_column`` is set to the length of the redacted text
    in code points. Rows without secrets, including those with null text, are unchanged.
    """

    def update_row(redacted_text: Column) -> Column:
        row = col("row").withField("text", coalesce(redacted_text, "row.text"))
        if not length_column:
            return row
        length = coalesce(F.length(redacted_text), col("row")[length_column])
        return row.withField(length_column, length)

    spans = col("spans")
    row = let(
        when(F.size(spans) > 0, _redact_spans(col("text"), spans, marker)), update_row
    )
    return _with_spans(docs, rules, None).select(inline_outer(array(row)))


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    queries = {
        rule: query for rule in rules if (query := build_trigram_query(rule.pattern))
    }
    rows = docs.select(
        struct("*").alias("row"), col("doc_id").cast("long"), text_or_empty()
    )
    is_candidate = dict.fromkeys(rules, lit(True))
    if queries:
        postings = build_index(docs) if index is None else index
        rows = join_lookup(
            rows, materialize(search_index(postings, [*queries.values()])), ["doc_id"]
        )
        for position, rule in enumerate(queries):
            # Avoid null for documents without hits, or Spark would still run the regex on them.
            is_hit = array_contains("hits", position).eqNullSafe(True)
            is_candidate[rule] = is_hit | isnull("doc_id")
    text = col("text")
    spans_per_rule = [
        when(
            is_candidate[rule] & text.rlike(rule.pattern),
            _find_match_spans(text, rule, rank),
        )
        for rank, rule in enumerate(rules)
    ]
    sorted_spans = sort_array(flatten(array_compact(array(*spans_per_rule))))
    output_fields = ("kind", "start", "end")
    spans = transform(
        sorted_spans,
        lambda span: struct(*(span[name].alias(name) for name in output_fields)),
    )
    return with_columns_no_inline(rows, spans=spans)


def _find_match_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Compute spans from cumulative match and gap lengths, as Spark does not report offsets."""

    def get_group_lengths(group: int) -> Column:
        return transform(regexp_extract_all(text, lit(rule.pattern), group), F.length)

    def build_span(end: Column, length: Column) -> Column:
        return struct(
            (end - length).alias("start"),
            lit(rank).alias("rank"),
            lit(rule.kind).alias("kind"),
            end.alias("end"),
        )

    # There is one more gap than matches, so the prefix sums run from 0 to the last match's end.
    gaps = split(text, rule.pattern)
    strides = zip_with(
        gaps, get_group_lengths(0), lambda gap, size: F.length(gap) + zeroifnull(size)
    )
    ends = F.filter(
        exclusive_scan(strides, lambda total, stride: total + stride),
        lambda _, i: i > 0,
    )
    span_lengths = transform(
        get_group_lengths(rule.group), lambda size: when(size >= rule.min_length, size)
    )
    if rule.whole_match and rule.group:
        span_lengths = zip_with(
            span_lengths,
            get_group_lengths(0),
            lambda secret_size, size: when(secret_size.isNotNull(), size),
        )
    return F.filter(
        zip_with(ends, span_lengths, build_span), lambda span: span.start.isNotNull()
    )


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    def rebuild_text(chunks: Column) -> Column:
        def build_segment(start: Column, prev_end: Column) -> Column:
            gap_text = chunked_substring(chunks, prev_end, start)
            return when(start >= prev_end, concat(gap_text, lit(marker)))

        prev_ends = exclusive_scan(
            spans.end, lambda max_end, end: greatest(max_end, end)
        )
        tail = chunked_substring(chunks, array_max(spans.end), F.length(text))
        return concat(
            array_join(zip_with(spans.start, prev_ends, build_segment), ""), tail
        )

    return let(pieces(text), rebuild_text)
