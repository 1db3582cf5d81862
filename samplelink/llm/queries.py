"""Queries that run each corpus operator on a full table and return a compact, verifiable result.

Files are written to a new directory under ``spark.checkpoint.dir`` unless ``output_dir`` is given.
"""

from dataclasses import replace

from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from samplelink.llm.archive import read_archive, write_archive
from samplelink.llm.cluster import text_or_empty
from samplelink.llm.collocations import mine_collocations
from samplelink.llm.decontamination import find_contamination
from samplelink.llm.divergence import audit_sources
from samplelink.llm.jaccard import SimilarityConfig, find_near_duplicates
from samplelink.llm.main_text import (
    extract_main_text,
    generate_training_pages,
    train_extractor,
)
from samplelink.llm.packing import tokenize_and_split, pack_pieces
from samplelink.llm.quality import evaluate_quality
from samplelink.llm.secret_scan import BASE_RULES, RULES, find_secrets
from samplelink.llm.sentence_pieces import PieceModel, encode_and_decode
from samplelink.llm.sharding import assign_shards, read_shards, write_shards
from samplelink.llm.token_files import read_token_files, write_token_files
from samplelink.llm.tokenizing import Vocabulary
from samplelink.llm.warc import (
    describe_records,
    build_page_records,
    read_warc,
    write_warc,
)
from samplelink.workspace import resolve_output_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def huffman_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum."""
    output_path = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_path, Vocabulary.load(spark), end_id=2)
    return (
        read_token_files(spark, output_path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and result, using cutoffs calibrated per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluate_quality(docs, labels).select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules
    )


def jaccard_components(
    spark: SparkSession, data_dir: str, accumulator: Accumulator | None = None
) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity of 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, SimilarityConfig(shingle_words=4, min_percent=85), accumulator
    )


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_shards: int = 16,
) -> DataFrame:
    """Write all documents to shards of roughly equal size, then read back their assignments.

    ``law`` names the quantity that is balanced. ``grown_shard`` is null because a document's shard
    under a larger shard count cannot be derived from its id.
    """
    output_path = resolve_output_dir(spark, output_dir)
    token_count = Vocabulary.load(spark).count(spark, "text")
    write_shards(
        assign_shards(
            read_table(spark, data_dir, "documents"), num_shards, token_count
        ),
        output_path,
    )
    return read_shards(spark, output_path).select(
        "doc_id",
        (octet_length(text_or_empty()) + 1).cast("long").alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page with a model trained on synthetic layouts."""
    model = train_extractor(generate_training_pages(spark))
    return extract_main_text(read_table(spark, data_dir, "pages"), model).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of the base kinds.

    Spans of the base kinds cover the whole match, so an assignment's span starts at the key name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, whole_match=rule in BASE_RULES) for rule in RULES]
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to a content-addressed archive, rebuild WARC files and list their records."""
    output_path = resolve_output_dir(spark, output_dir)
    write_archive(
        build_page_records(read_table(spark, data_dir, "pages")),
        f"{output_path}/archive",
    )
    write_warc(read_archive(spark, f"{output_path}/archive"), f"{output_path}/warc")
    return describe_records(read_warc(spark, f"{output_path}/warc"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_and_split(
        read_table(spark, data_dir, "documents"), Vocabulary.load(spark), end_id=0
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and the location of its longest verbatim match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        col("longest.length").alias("longest_match"),
        col("longest.start").alias("longest_match_start"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of 2-5 words that occur at least 100 times."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source divergence per language and each source's 50 most overrepresented terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    round_tripped = encode_and_decode(
        read_table(spark, data_dir, "documents"), PieceModel.load(spark)
    )
    return round_tripped.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
