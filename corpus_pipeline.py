"""Pipeline from raw documents to packed training sequences, built on ``samplelink.llm``.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input
columns, including any extra ones, and all accept empty input. Every stage processes the full text
of each document, regardless of length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from samplelink.llm.cluster import materialize
from samplelink.llm.decontamination import drop_contaminated
from samplelink.llm.jaccard import drop_near_duplicates
from samplelink.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from samplelink.llm.quality import drop_low_quality
from samplelink.llm.queries import read_table
from samplelink.llm.secret_scan import redact_secrets
from samplelink.llm.tokenizing import Vocabulary
from samplelink.session import build_session


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, e.g. null or empty text. Duplicates fare the same."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest id.

    Null ids sort last. Rows with no words never count as duplicates and are all kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with 5% or more of their words in benchmark passages.

    Rows with no words are kept. Each row is evaluated on its own text, so duplicate rows are
    either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` if present.

    No rows are dropped and null text stays null. Duplicate rows are redacted identically, and
    overlapping secrets are merged into one placeholder.
    """
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its token id chunks with their positions in the sequences.

    Each text ends with token id 0, so null or empty text yields only that token. Text longer than
    one sequence is split into chunks, and duplicate rows are packed once per occurrence.
    """
    packed_df = pack_pieces(tokenize_and_split(docs, Vocabulary.load(spark), end_id=0))
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "source", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.source)).write.parquet(args.output)


if __name__ == "__main__":
    main()
