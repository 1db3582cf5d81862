"""JDBC test helpers. Derby ships with Spark and runs embedded in its JVM, so no server is needed."""

import re
from pathlib import Path
from uuid import uuid4


def derby(spark, **tables) -> str:
    """Create an in-memory database with statement logging enabled and return its JDBC URL.

    Each DataFrame is written to the table ``raw_<name>`` and exposed as the view ``<name>``.
    """
    spark._jvm.System.setProperty("derby.language.logStatementText", "false")
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    for name, df in tables.items():
        df = df.toDF(*map(str.upper, df.columns))
        df.coalesce(1).write.jdbc(url, f"raw_{name}")
        # Spark writes strings as CLOB, which Derby cannot compare.
        columns = [
            (
                f"CAST({column} AS VARCHAR(32000)) AS {column}"
                if dtype == "string"
                else f'"{column}"'
            )
            for column, dtype in df.dtypes
        ]
        execute(
            spark,
            url,
            f"CREATE VIEW {name} AS SELECT {', '.join(columns)} FROM raw_{name}",
        )
    spark._jvm.System.setProperty("derby.language.logStatementText", "true")
    return url


def execute(spark, url: str, statement: str) -> None:
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    try:
        connection.createStatement().execute(statement)
    finally:
        connection.close()


def get_fetch_predicates(spark, url: str, relation: str) -> list[str]:
    """Return the predicates of logged queries on ``relation``, except counts and schema probes."""
    log = Path(spark._jvm.System.getProperty("derby.stream.error.file")).read_text()
    db_name = re.search("memory:([0-9a-f]+)", url)[1]
    queries = re.findall(
        rf"{db_name}.*Executing prepared statement: (.*) :End prepared", log
    )
    return [
        query.partition(f" FROM {relation} ")[2]
        for query in queries
        if f" FROM {relation} " in query
        and "COUNT(" not in query
        and "1=0" not in query
    ]
