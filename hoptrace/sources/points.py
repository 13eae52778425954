"""Points of a time-series store as lines of text: ``name,tag=…,tag=… field=…,field=… time``.

Every export is a folder of its own below the target, named so that the latest
one sorts last; it replaces the earlier ones, which stay until they are cleared
away with the store's retention.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TAG = r"(?:[^,= \\]|\\.|\\$)*"


def decimal_text(number: Column) -> Column:
    """A double as a plain decimal number, without an exponent, that reads back as the same double."""
    return F.when(number.isNotNull(), F.regexp_replace(F.format_string("%.30f", number), r"\.?0+$", ""))


def write_points(rows: DataFrame, folder: str, name: str, tags: list[str], fields: list[str], time: str) -> str:
    """Write a line for each row and return the new export's path; null tags and fields are left out of their line.

    ``fields`` are doubles, ``time`` is a whole number. Commas, equals signs and
    spaces in tags are escaped. A row without any field is no point to the
    store; its line is written with an empty field part.
    """
    tag = [F.concat(F.lit(f",{t}="), F.regexp_replace(F.col(t).cast("string"), "([,= ])", r"\\$1")) for t in tags]
    field = [F.concat(F.lit(f"{f}="), decimal_text(F.col(f))) for f in fields]
    line = F.concat_ws(" ", F.concat_ws("", F.lit(name), *tag), F.concat_ws(",", *field), F.col(time).cast("string"))
    path = f"{folder.rstrip('/')}/export-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    rows.select(line.alias("value")).write.text(path)
    return path


def latest_export(spark: SparkSession, folder: str) -> str | None:
    """The newest finished export below ``folder``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/export-*/_SUCCESS")
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(root)
    return max((f.getPath().getParent().toString() for f in found), default=None)


def read_points(spark: SparkSession, path: str, tags: dict[str, str], fields: list[str], time: str) -> DataFrame:
    """The points of one export: ``tags`` (name and type), ``time`` and ``fields`` as doubles; what a line lacks is null."""
    parts = spark.read.text(path).select(F.regexp_extract("value", r"^(.*) (\S*) (-?\d+)$", 1).alias("head"), F.substring_index("value", " ", -2).alias("rest"))
    given = parts.withColumn("given", F.str_to_map(F.substring_index("rest", " ", 1), F.lit(","), F.lit("=")))

    def tag(name: str, kind: str) -> Column:
        found = F.regexp_extract("head", rf"(?<!\\),{name}=({TAG})", 1)
        return F.when(F.col("head").rlike(rf"(?<!\\),{name}="), F.regexp_replace(found, r"\\([,= ])", "$1")).cast(kind).alias(name)

    return given.select(*[tag(n, kind) for n, kind in tags.items()], F.substring_index("rest", " ", -1).cast("long").alias(time),
                        *[F.col("given")[f].cast("double").alias(f) for f in fields])
