"""Text reports, each stored as one small file with sections separated by blank lines."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources import files


def save_report(
    spark: SparkSession, uri: str, sections: Iterable[Iterable[str]]
) -> None:
    """Write a report to ``uri``, overwriting any existing file."""
    text = "\n\n".join("\n".join(lines) for lines in sections)
    files.write_text(spark, uri, text + "\n")


def read_report(spark: SparkSession, uri: str) -> DataFrame:
    """Read a saved report as ``(line_no, line)`` rows, numbered from 1."""
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    numbered_df = spark.read.text(uri, wholetext=True).select(
        F.posexplode(lines).alias("at", "line")
    )
    return numbered_df.select((F.col("at") + 1).alias("line_no"), "line")
