"""Writing results: delimited reports, versioned tables and append-only logs.

A *versioned table* is a folder of complete Parquet snapshots ``v=00000001``,
``v=00000002`` ... A new version is written to a folder that did not exist
before and counts once Spark's job commit has written its ``_SUCCESS`` marker,
so readers see either the previous version or the new one, never a partial
write: replacing a table is atomic. Old versions stay until an operator
removes them, which also allows reading a table as of an earlier version.

An *append-only log* is a Parquet folder that only ever receives appends;
jobs use it to record which deliveries they have already applied, so that a
restart after a failure skips them.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.session import fresh_work_dir

_VERSION = re.compile(r"^v=(\d{8})$")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared work root and return the stored rows.

    For a small result that several later steps read: none of them derives it again.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, path: str, folders: str | None = None) -> None:
    """Write rows as ``;``-separated text part files into a new folder.

    ``folders`` names a column that gets one subfolder per value and no field.

    Fails if the folder exists, so an earlier result is never overwritten.
    A sorted DataFrame keeps its order across the numbered part files. Text
    is written as is: no quoting and no trimming, NaN as ``NaN`` and NULL as
    an empty field (so an empty text reads back as NULL).
    """
    writer = df.write.partitionBy(folders) if folders else df.write
    (
        writer.option("sep", ";")
        .option("quote", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .mode("errorifexists")
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a report written by :func:`write_report` with its schema."""
    return spark.read.schema(schema).option("sep", ";").csv(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of a table whose write has committed, oldest first."""
    fs, p = _hadoop_path(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    v = committed_versions(spark, root)
    return v[-1] if v else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def write_table(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root``; returns it.

    The version folder must not exist, so two concurrent writers cannot both
    publish the same version: the second one fails.
    """
    spark = df.sparkSession
    current = latest_version(spark, root) or 0
    fs, _ = _hadoop_path(spark, root)
    version = current + 1
    while fs.exists(_hadoop_path(spark, version_path(root, version))[1]):
        version += 1
    df.write.mode("errorifexists").parquet(version_path(root, version))
    return version


def read_table(spark: SparkSession, root: str, version: int | None = None, schema=None) -> DataFrame | None:
    """The latest committed version of a table (or a given one); None if there is none."""
    v = version if version is not None else latest_version(spark, root)
    if v is None or not path_exists(spark, f"{version_path(root, v)}/_SUCCESS"):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(root, v))


def append_log(df: DataFrame, root: str) -> None:
    """Append rows to an append-only log folder."""
    df.write.mode("append").parquet(root)


def read_log(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows of an append-only log; empty with ``schema`` when it does not exist yet."""
    fs, p = _hadoop_path(spark, root)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


# ------------------------------------------------------------------ month-keyed versioned tables
#
# A month-keyed table is a list of data folders plus, per version, a manifest
# of (month, path) rows saying which folder holds the current rows of each
# calendar month (month = year * 100 + month of a date column). A row with a
# NULL month names the default folder for every month not listed; a row with
# a NULL path marks a month that has no rows. Version 1 can point the default
# at an existing table, so starting from a stored history copies nothing.

_MANIFEST_SCHEMA = "month int, path string"


def _manifest_root(root: str) -> str:
    return f"{root.rstrip('/')}/manifest"


def month_of_date(date_col: str) -> F.Column:
    return (F.year(date_col) * 100 + F.month(date_col)).cast("int")


def _next_month(m: int) -> int:
    return m + 89 if m % 100 == 12 else m + 1


def _month_start(m: int) -> dt.date:
    return dt.date(m // 100, m % 100, 1)


def _in_months(date_col: str, months: list[int]) -> F.Column:
    """Predicate for dates in a list of months.

    Date ranges reach the Parquet scan, a new one wherever over a year has no
    listed month; a set lookup on the month key then keeps exactly the listed months.
    """
    if not months:
        return F.lit(False)
    ranges: list[list[int]] = []
    for m in sorted(set(months)):
        if ranges and m - ranges[-1][1] <= 100:
            ranges[-1][1] = m
        else:
            ranges.append([m, m])
    day = F.col(date_col)
    in_range = reduce(or_, [(day >= F.lit(_month_start(a))) & (day < F.lit(_month_start(_next_month(b)))) for a, b in ranges])
    return in_range & month_of_date(date_col).isin(sorted(set(months)))


def _not_in_months(date_col: str, months: list[int]) -> F.Column:
    if not months:
        return F.lit(True)
    return ~month_of_date(date_col).isin(sorted(set(months)))


def read_manifest(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """The (month, path) rows of a committed version of a month-keyed table."""
    return read_table(spark, _manifest_root(root), version=version, schema=_MANIFEST_SCHEMA)


def start_months(spark: SparkSession, root: str, base_path: str, version: int | None = None) -> int:
    """Publish a first version whose every month is read from ``base_path``."""
    manifest = spark.createDataFrame([(None, base_path)], _MANIFEST_SCHEMA)
    mroot = _manifest_root(root)
    if version is None:
        return write_table(manifest, mroot)
    manifest.write.mode("overwrite").parquet(version_path(mroot, version))
    return version


def read_months(spark: SparkSession, root: str, schema: str, date_col: str = "obs_date",
                months: list[int] | None = None, version: int | None = None) -> DataFrame:
    """Rows of a month-keyed table, optionally only of some months.

    Each folder is read with a date-range filter to the months the manifest
    maps to it, which reaches the Parquet scan. Columns of ``schema`` missing
    from older folders read as NULL. The manifest has at most one row per
    month, so it is a small, calendar-bounded collect.
    """
    manifest = read_manifest(spark, root, version)
    if manifest is None:
        return spark.createDataFrame([], schema)
    rows = manifest.collect()
    listed = {r["month"]: r["path"] for r in rows if r["month"] is not None}
    default = next((r["path"] for r in rows if r["month"] is None), None)
    wanted = set(months) if months is not None else None
    by_path: dict[str, list[int]] = {}
    for m, path in listed.items():
        if path is not None and (wanted is None or m in wanted):
            by_path.setdefault(path, []).append(m)
    out = spark.createDataFrame([], schema)
    for path, ms in sorted(by_path.items()):
        out = out.unionByName(spark.read.schema(schema).parquet(path).filter(_in_months(date_col, ms)))
    if default is not None:
        if wanted is None:
            cond = _not_in_months(date_col, list(listed))
        else:
            cond = _in_months(date_col, [m for m in wanted if m not in listed])
        out = out.unionByName(spark.read.schema(schema).parquet(default).filter(cond))
    return out


def write_months(df: DataFrame, root: str, date_col: str, token: str, base_version: int | None,
                 months: list[int] | None = None, version: int | None = None) -> int:
    """Write the rows of ``months`` to a new folder and publish a new version.

    ``df`` must hold the complete new rows of exactly those months (of every
    month it contains when ``months`` is None). The new
    manifest maps them to the new folder (or to no rows) and keeps the base
    version's entries for every other month. The data are written first; the
    version counts once its manifest commits, so readers switch atomically
    and untouched months are never rewritten. ``token`` names the folder; with
    an explicit ``version`` a repeated write (a replayed streaming batch)
    replaces its own earlier attempt.
    """
    spark = df.sparkSession
    folder = f"{root.rstrip('/')}/parts/{token}"
    key = month_of_date(date_col)
    # Range-cluster by month, then station and day: few files, each covering a run of months or a part of a large one.
    df.repartitionByRange(key, "station", date_col).sortWithinPartitions(key, "station", date_col).write.mode("overwrite").parquet(folder)
    present = {r[0] for r in spark.read.parquet(folder).select(month_of_date(date_col)).distinct().collect()}
    touched = set(months) if months is not None else present
    new_rows = [(m, folder if m in present else None) for m in sorted(touched)]
    base = read_manifest(spark, root, base_version)
    kept = [] if base is None else [(r["month"], r["path"]) for r in base.collect() if r["month"] not in touched]
    manifest = spark.createDataFrame(kept + new_rows, _MANIFEST_SCHEMA).coalesce(1)
    mroot = _manifest_root(root)
    if version is None:
        return write_table(manifest, mroot)
    manifest.write.mode("overwrite").parquet(version_path(mroot, version))
    return version
