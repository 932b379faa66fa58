"""Moving objects to the archive from tasks."""

import os
from logaudit.sinks.fs import qualified


def put(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write(text)


def moves(frame):
    return {os.path.basename(row.path): row.archived_path and os.path.basename(row.archived_path) for row in frame.collect()}


def test_paths_get_the_scheme_that_spark_takes(spark, scratch):
    assert qualified(spark, scratch) == f"file:{scratch}"
