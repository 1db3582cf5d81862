"""Track which tables a job scans for each of its writes."""

from pyspark.sql import DataFrameWriter


def record_scans(monkeypatch) -> list[list[str]]:
    """Return a list that collects the scan paths in the plan of each later Parquet or CSV write."""
    scans_per_write = []

    def get_scan_paths(df):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        nodes = (leaves.apply(i) for i in range(leaves.size()))
        relations = (node for node in nodes if node.nodeName() == "LogicalRelation")
        return [
            node.relation().location().rootPaths().head().toString()
            for node in relations
        ]

    def wrap_write(write):
        def wrapper(writer, *args, **kwargs):
            scans_per_write.append(get_scan_paths(writer._df))
            return write(writer, *args, **kwargs)

        return wrapper

    for file_format in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            wrap_write(getattr(DataFrameWriter, file_format)),
        )
    return scans_per_write


def count_table_scans(table: str, scans_per_write: list[list[str]]) -> int:
    return sum(
        path.endswith(f"/{table}.parquet")
        for paths in scans_per_write
        for path in paths
    )
