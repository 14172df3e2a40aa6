"""Day-partitioned tables whose files can be rewritten while rows keep landing.

Writers append files to the folder ``landed``.  A rewrite puts its new files
and the list of the ones that they replace into one new folder of
``versions``, which appears by a single rename.  Readers take every landed
file that no version has replaced, and the files of the versions: they see all
days before the rewrite or all after it, and never miss a row landed
meanwhile.  Old days can leave the table the same way.  Nothing is deleted.

The store must rename folders as one step, as HDFS and local disks do.
"""

from __future__ import annotations

import datetime
import re
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartograph.config import checkpointed
from cartograph.operators.sizing import bounded_broadcast

MAX_BROADCAST_FILES = 1_000_000
#: Rows that a task rewrites when files are small, and the fewest tasks while there are as many files.
ROWS_PER_TASK, MIN_TASKS = 1_000_000, 64
DAY_FOLDER = re.compile(r"/purchase_date=(\d{4}-\d\d-\d\d)/[^/]*$")


def versions_with(spark: SparkSession, root: str, part: str) -> list[int]:
    """Numbers of the folders ``version-<n>`` below ``root`` that hold a folder ``part``, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = store.globStatus(path(f"{root}/version-*/{part}")) or []
    return sorted(int(f.getPath().getParent().getName().split("-")[1]) for f in found)


def latest_version(spark: SparkSession, root: str) -> int:
    """Number of the latest folder ``version-<n>`` below ``root``; 0 when there is none."""
    return max(versions_with(spark, root, "*"), default=0)


def publish_version(spark: SparkSession, staged: str, root: str, version: int) -> None:
    """Make the finished folder ``staged`` that version, by one rename; fails if another run has written it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    store, target = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path(f"{root}/version-{version}")
    if store.exists(target) or not store.rename(path(staged), target):
        raise RuntimeError(f"another run has written {target}; run again")


class DayTable:
    """A table partitioned by ``purchase_date`` that is read through its versions."""

    def __init__(self, spark: SparkSession, landed: str, versions: str, schema: StructType):
        self.spark, self.landed, self.versions, self.schema = spark, landed.rstrip("/"), versions.rstrip("/"), schema

    def version(self) -> int:
        """Number of the latest version; 0 before the first rewrite."""
        return latest_version(self.spark, self.versions)

    def _files(self, folder: str) -> list[str]:
        try:
            return [unquote(f) for f in self.spark.read.schema(self.schema).parquet(folder).inputFiles()]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []  # nothing has landed yet

    def files(self, before: datetime.date | None = None) -> dict[str, list[str]]:
        """The files that make up the table now, by the folder that their day folders lie in.

        With ``before``, only those of earlier days; undated rows have no day.
        """
        live, version = {self.landed: self._files(self.landed)}, self.version()
        if version:
            # A rewrite takes in the whole table, so only the latest one's rows are in use.
            for latest in [n for n in versions_with(self.spark, self.versions, "rows") if n <= version][-1:]:
                live[f"{self.versions}/version-{latest}/rows"] = self._files(f"{self.versions}/version-{latest}/rows")
            replaced = {r[0] for r in self.replaced_files().toLocalIterator()}
            live = {folder: [f for f in found if f not in replaced] for folder, found in live.items()}
        if before:
            live = {folder: [f for f in found if (day := DAY_FOLDER.search(f)) and datetime.date.fromisoformat(day[1]) < before]
                    for folder, found in live.items()}
        return live

    def replaced_files(self) -> DataFrame:
        """``file``: every file that is no longer part of the table."""
        version = self.version()
        return (self.spark.read.schema("file string").parquet(f"{self.versions}/version-{version}/replaced") if version
                else self.spark.createDataFrame([], "file string"))

    def _rows(self, files: dict[str, list[str]]) -> DataFrame:
        """Rows of the given files, with ``_file`` and ``_at``, the place of the row in it."""
        rows = self.spark.createDataFrame([], self.schema).withColumns(
            {"_file": F.lit(None).cast("string"), "_at": F.lit(None).cast("long")})
        for folder, found in files.items():
            if found:
                part = self.spark.read.schema(self.schema).option("basePath", folder).parquet(*found)
                rows = rows.union(part.select(*self.schema.names, "_metadata.file_path", "_metadata.row_index"))
        return rows

    def read(self, files: dict[str, list[str]] | None = None) -> DataFrame:
        """The rows of the table as it is now, or of some of its files."""
        return self._rows(self.files() if files is None else files).select(*self.schema.names)

    def read_with_file_numbers(self) -> DataFrame:
        """The rows with ``file_number``, which numbers the files of each day from 1."""
        rows = self._rows(self.files())
        numbers = checkpointed(rows.groupBy("purchase_date", F.col("_file").alias("of")).count().withColumn(
            "file_number", F.row_number().over(Window.partitionBy("purchase_date").orderBy("of"))).select("of", "file_number"))
        return rows.join(bounded_broadcast(numbers, MAX_BROADCAST_FILES), F.col("_file") == F.col("of")).select(
            *self.schema.names, "file_number")

    def bytes_per_row(self) -> float:
        """Average stored size of a row."""
        sizes = self.spark.read.format("binaryFile").load([f for found in self.files().values() for f in found]).agg(F.sum("length"))
        return (sizes.first()[0] or 0) / max(self.read().count(), 1)

    def compact(self, rows_per_file: int) -> None:
        """Rewrite every day into files of exactly ``rows_per_file`` rows and at most one smaller.

        A row's place in its day follows from its file and its position there,
        so a day of any size is dealt to as many tasks as it has new files.
        """
        version, files = self.version(), self.files()
        rows = self._rows(files)
        before = Window.partitionBy("purchase_date").orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
        # One row for each file, and one for each day.
        sizes = checkpointed(rows.groupBy("purchase_date", F.col("_file").alias("of")).agg(F.count("*").alias("n")))
        days = sizes.groupBy(F.col("purchase_date").alias("day")).agg(F.sum("n").alias("rows"), F.ceil(F.sum("n") / rows_per_file).alias("new"))
        total, new_files = days.agg(F.sum("rows"), F.sum("new")).first()
        days = days.select("day", (F.sum("new").over(Window.orderBy("day")) - F.col("new")).alias("first"))
        offsets = sizes.join(F.broadcast(days), F.col("purchase_date").eqNullSafe(F.col("day"))).select(
            "of", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
        placed = rows.join(bounded_broadcast(offsets, MAX_BROADCAST_FILES), F.col("_file") == F.col("of")).withColumn(
            "_number", (F.col("first") + F.floor((F.col("before") + F.col("_at")) / rows_per_file)).cast("int"))
        staged = f"{self.versions}/staged-{uuid.uuid4().hex}"
        # Each new file comes whole to one task, and a large one alone; in order, only a day's last one can be smaller.
        tasks = max(1, min(new_files or 0, max(MIN_TASKS, (total or 0) // ROWS_PER_TASK)))
        (placed.repartitionById(tasks, "_number").sortWithinPartitions("purchase_date", "_number").select(*self.schema.names)
         .write.option("maxRecordsPerFile", rows_per_file).partitionBy("purchase_date").parquet(f"{staged}/rows"))
        self._switch(staged, version, files)

    def take_out(self, version: int, files: dict[str, list[str]], beside: dict[str, DataFrame]) -> None:
        """Take whole files out of the table as it was at ``version``; the tables ``beside`` appear at the same moment."""
        staged = f"{self.versions}/staged-{uuid.uuid4().hex}"
        for name, rows in beside.items():
            rows.write.parquet(f"{staged}/{name}")
        self._switch(staged, version, files)

    def stored_beside(self, name: str) -> list[str]:
        """Folders of the tables that were stored under ``name`` as files were taken out."""
        return [f"{self.versions}/version-{n}/{name}" for n in versions_with(self.spark, self.versions, name)]

    def _switch(self, staged: str, version: int, files: dict[str, list[str]]) -> None:
        replaced = self.spark.createDataFrame([(f,) for found in files.values() for f in found], "file string")
        if version:
            replaced = replaced.union(self.spark.read.parquet(f"{self.versions}/version-{version}/replaced"))
        replaced.write.parquet(f"{staged}/replaced")
        self._publish(staged, version + 1)

    def _publish(self, staged: str, version: int) -> None:
        publish_version(self.spark, staged, self.versions, version)
