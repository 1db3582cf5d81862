"""Encode and decode full texts with a SentencePiece BPE model, without a shuffle.

Results match the ``sentencepiece`` library with sampling disabled and no BOS or EOS ids. Rows are
processed independently, including duplicates, and empty input gives empty output. All columns pass
through unchanged, except for each function's output columns.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from samplelink.llm.cluster import ARROW_BATCH_BYTES, prepare_executors, make_text_udf
from samplelink.llm.piece_codec import PieceCodec, read_normalizer_config

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
IDS_TYPE = pa.list_(pa.int32())
ROUND_TRIP_TYPE = pa.struct({"ids": IDS_TYPE, "decoded": pa.string()})

_get_codec = lru_cache(maxsize=1)(PieceCodec)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model, broadcast so that only the driver needs the file."""

    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Load the BPE model at ``path``, or ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
        model_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )
        model_bytes = model_path.read_bytes()
        read_normalizer_config(model_bytes)
        prepare_executors(spark)
        return cls(spark.sparkContext.broadcast(model_bytes))

    def codec(self) -> PieceCodec:
        """Return the model's codec, which is built once per worker and cached."""
        return _get_codec(self.definition.value)


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode ``text`` into an ``ids`` column, without truncation. Null and empty texts have no ids.

    User-defined symbols are never split. Out-of-vocabulary characters fall back to byte ids, or to
    one unknown id per consecutive run if the model has no byte pieces.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return model.codec().encode(texts)

    encode_udf = make_text_udf(docs.sparkSession, encode, IDS_TYPE, ARROW_BATCH_BYTES)
    return docs.withColumn("ids", encode_udf("text"))


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. A null or empty list decodes to an empty string.

    Control ids are skipped, and each byte that is not part of a valid character becomes U+FFFD. A
    null or out-of-vocabulary id raises an error.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        return model.codec().decode(id_lists)

    return df.withColumn("decoded", arrow_udf(decode, "string")("ids"))


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Fuse ``encode_pieces`` and ``decode_pieces`` so that ids are sent to the JVM only once."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = model.codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, model.codec().decode(ids)], type=ROUND_TRIP_TYPE
        )

    round_trip_udf = make_text_udf(
        docs.sparkSession, round_trip, ROUND_TRIP_TYPE, ARROW_BATCH_BYTES
    )
    output_cols = {name: col("ids")[name] for name in ROUND_TRIP_TYPE.names}
    return docs.withColumn("ids", round_trip_udf("text")).withColumns(output_cols)
