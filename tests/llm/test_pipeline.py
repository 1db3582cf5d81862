"""Tests that each corpus pipeline stage handles injected defects and preserves clean documents."""

from pyspark.sql.functions import length

import corpus_pipeline
from samplelink.llm.cluster import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents_df, prose
from tests.llm.test_packing import reference_pieces, validate_and_group_sequences
from tests.tables import make_df

BENCHMARK_ITEM = prose(1_000, 30)
CLEAN_DOCS = [(100 + n, prose(100 + n, 60)) for n in range(70)]


def write_source(spark, source_dir, rows):
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS] + [(200, 0)]
    tables = {
        "documents": make_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": make_df(spark, "doc_id long, quality int", labels),
        "benchmark": make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{source_dir}/{name}.parquet")
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def test_each_stage_produces_expected_rows(spark, tmp_path, plain_ids):
    low_quality = [(200 + n, prose(200 + n, 60).replace(" ", " | ")) for n in range(2)]
    duplicates = [(300, CLEAN_DOCS[0][1]), (301, CLEAN_DOCS[1][1] + " and more")]
    contaminated = (400, f"{prose(400, 60)} {BENCHMARK_ITEM}")
    # The password is a dummy test value.
    with_secret, redacted = (
        (500, f"{prose(500, 60)} password={value}")
        for value in ("madeup", "[REDACTED]")
    )
    valid_edge_cases = [
        row for row in EDGE_CASE_DOCS if len((row[1] or "").split()) >= 20
    ]
    deduplicated = CLEAN_DOCS + list(dict.fromkeys(valid_edge_cases))
    expected_by_stage = [
        [*CLEAN_DOCS, *valid_edge_cases, *duplicates, contaminated, with_secret],
        [*deduplicated, contaminated, with_secret],
        [*deduplicated, with_secret],
        [*deduplicated, redacted],
    ]
    docs_df = write_source(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            *EDGE_CASE_DOCS,
            *low_quality,
            *duplicates,
            contaminated,
            with_secret,
        ],
    )
    input_dtypes = docs_df.dtypes
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_dtypes
        assert_same_rows(
            docs_df,
            make_documents_df(spark, expected_rows).withColumn(
                "n_chars", length("text")
            ),
        )

    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert_same_rows(
        [(*row[:4], bytes(row.ids)) for row in packed_rows],
        [
            piece
            for doc_id, text in expected_by_stage[-1]
            for piece in reference_pieces(doc_id, [*plain_ids(text), 0], 2048)
        ],
    )
    assert (
        len(validate_and_group_sequences(packed_rows, 2048))
        < sum(row.length for row in packed_rows) / 2048 + 2
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_source(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
