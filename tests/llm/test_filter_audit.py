"""Effects of filter orders against SQL over the same tables, and on small made-up rows."""

import os
from pathlib import Path

import duckdb
import pytest

from logaudit.llm import filter_audit
from logaudit.llm.queries import filter_interactions
from tests.conftest import tables

SQL = (Path(filter_audit.__file__).parent / "sql" / "filter_interactions.sql").read_text()
LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_equals_sql(spark, sf):
    connection = duckdb.connect()
    for name in ("documents", "labels"):
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(tables(sf), name)}.parquet'")
    assert sorted(map(tuple, filter_interactions(spark, tables(sf)).collect())) == sorted(connection.execute(SQL).fetchall())


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60))
    docs = [(3, long, None, "x"), (1, long, "", "x"), (1, long, "", "x"), (None, long, "a", "x"), (4, None, "a", "x"), (5, "A# " + long, "a", "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string, failed string")
    labels = spark.createDataFrame([(3, 1, None), (3, 0, 1), (None, 1, 1)], LABELS)
    found = {(row.part, row.filter_order, row.step): row[3:] for row in filter_audit.filter_interactions(docs, labels).collect()}
    assert len(found) == 2 * 600
    # Document 3 repeats the text of document 1, whose own repeated row is no copy of it.
    assert found["", "EABCD", 1] == (2, 1, 0, 1, 1, 1, 120)
    assert found["a", "ABCDE", 1] == (2, 1, 0, 1, 0, 0, 120)
    assert found["a", "ABCDE", 4] == (1, 1, 0, 1, 0, 0, 120)
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0
