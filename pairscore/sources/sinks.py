"""Output sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_predictions(scored: DataFrame, path: str) -> None:
    """Replace ``path`` with headerless ``id,prediction`` CSV part files.

    Spark's overwrite mode clears the folder before the job writes, and the file
    committer publishes part files only when the job commits, so a rerun after a
    stop leaves the output of exactly one run.
    """
    scored.select("id", "prediction").write.mode("overwrite").option("header", "false").csv(path)
