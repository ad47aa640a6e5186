"""Reader for the legacy archiver's JSON Lines files, with one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under `<root>/<year>/<month>/<day>/` as `file_path`, `line_no` and `line`.

    `root` is replaced with '/raw' in each path, and line numbers start at 1. The files are tiny, so
    each is read whole, which allows numbering its lines without a shuffle.
    """
    files_df = spark.read.text(f"{root}/*/*/*", wholetext=True)
    path = F.concat(F.lit("/raw/"), F.substring_index("_metadata.file_path", "/", -4))
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    return files_df.select(path.alias("file_path"), F.posexplode(lines)).select(
        "file_path",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.col("col").alias("line"),
    )
