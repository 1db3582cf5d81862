"""Synthetic documents for testing the corpus operators."""

from random import Random

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from tests.tables import make_df

# Column names that the operators use internally, added to inputs to test for collisions.
CONFLICTING_COLUMNS = "row node words spans hits ids shard slot group found kept step text_hash weight".split()


def prose(seed: int, n_words: int) -> str:
    """Generate random text of mostly unique words, with punctuation and line breaks."""
    rng = Random(seed)
    return "".join(
        "".join(rng.choices("aeioulnrstmégk", k=rng.randint(3, 8)))
        + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(n_words)
    ).strip()


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Ünïcödé 𝔘𝔫𝔦 字字 a b  c \x00 İK"),
    (6, prose(6, 40)),
    (6, prose(6, 40)),
    (7, prose(7, 30)),
    (7, prose(8, 30)),
    (None, prose(9, 25)),
    (None, None),
    (-(2**63), "lowest id  <|endoftext|> it's\n\n  here. "),
    (2**63 - 1, prose(10, 30_000)),
]


def make_documents_df(spark, rows, partitions: int = 3):
    """Build a DataFrame from (doc_id, text) ``rows``, plus a null ``lang`` and conflicting columns."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS} | {
        "lang": lit(None).cast("string")
    }
    df = make_df(spark, "doc_id long, text string", rows)
    return df.repartition(partitions).withColumns(extra_columns)


def encode_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def run_sql_on_documents(sql: str, source_dir) -> pa.Table:
    """Run ``sql`` in DuckDB against the ``documents`` table in ``source_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(sql))
