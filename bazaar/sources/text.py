"""Raw text lines, such as a ``key<TAB>value`` feed file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` as one ``value`` column; a missing path raises.

    Lines are split on LF, CRLF or CR and kept otherwise exactly, so a line
    parser sees trailing tabs and spaces as written.
    """
    return spark.read.text(path)
