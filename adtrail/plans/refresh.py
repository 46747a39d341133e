"""Silver and the user journeys kept current as log files land.

Files are applied one after another. Each adds its paid impressions to silver
and rebuilds the journeys of the users in it, and of no others.

Files that wait together are worked out together: their rows are written at once,
each with the number of its file (its batch), and a user's journey is written as
it stands after each file that touches it. Recording a file then brings both
tables to their state after it.

Both tables lie in folders named after the attempt that wrote them. The record
of applied files, written last, names the attempts and batches that count. So a
run can stop at any point: what it left unrecorded is never read, and the next
run applies those files again. One refresh may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.operators.bronze import HeaderError, NoDataFilesError, assign_impression_ids, check_headers, parse_lines
from adtrail.operators.cleaning import clean_impressions
from adtrail.operators.journeys import user_journeys
from adtrail.sources.layers import exists, write_layer

#: Ids of one file's impressions start at its batch number times this.
IDS_PER_BATCH = 1 << 40
#: After so many files, all journeys are written once more, so that readers can skip the older ones.
REWRITE_EVERY = 64
#: At most so many waiting files are worked out together; a run that stops repeats no more than these.
FILES_AT_ONCE = 256

APPLIED = (
    "file_path string, batch int, accepted_lines long, silver_rows long, updated_users long, new_users long, "
    "journeys long, attempt string, whole boolean"
)


@dataclass
class LiveTables:
    """Silver and the user journeys under ``root``, as far as files are applied."""

    spark: SparkSession
    root: str

    def applied(self) -> DataFrame:
        """One row for each applied file, with what it changed."""
        if not exists(self.spark, f"{self.root}/applied"):
            return self.spark.createDataFrame([], APPLIED)
        return self.spark.read.schema(APPLIED).parquet(f"{self.root}/applied")

    def _recorded(self, table: str, batches: DataFrame) -> DataFrame:
        """Rows of the recorded batches; a join on the folder's name prunes other attempts."""
        return self.spark.read.parquet(f"{self.root}/{table}").join(F.broadcast(batches), ["attempt", "batch"]).drop("attempt")

    def _silver(self) -> DataFrame:
        return self._recorded("silver", self.applied().select("attempt", "batch"))

    def silver(self) -> DataFrame:
        return self._silver().drop("batch")

    def _journeys(self) -> DataFrame:
        applied = self.applied()
        whole = applied.where("whole").agg(F.coalesce(F.max("batch"), F.lit(1)).alias("first_batch"))
        batches = applied.select("attempt", "batch").join(whole, F.col("batch") >= F.col("first_batch"))
        return self._recorded("user_journeys", batches.select("attempt", "batch"))

    def journeys(self) -> DataFrame:
        """The newest journey of each user."""
        newest = Window.partitionBy("uid").orderBy(F.desc("batch"))
        rows = self._journeys().withColumn("_age", F.row_number().over(newest))
        return rows.where("_age = 1").drop("_age", "batch")

    def _write(self, df: DataFrame, table: str, attempt: str) -> DataFrame:
        return self.spark.read.parquet(write_layer(df, f"{self.root}/{table}/attempt={attempt}"))

    def apply(self, lines: DataFrame, file_paths: Sequence[str]) -> None:
        """Bring both tables up to date with newly landed files, in the given order; ``lines`` may hold other files too."""
        files = self.spark.createDataFrame([(path,) for path in file_paths], "file_path string")
        lines = lines.join(F.broadcast(files), "file_path", "left_semi")
        try:
            check_headers(lines, files=files)
        except HeaderError:
            if len(file_paths) == 1:
                raise
            middle = len(file_paths) // 2  # files before the wrong one are still applied
            self.apply(lines, file_paths[:middle])
            self.apply(lines, file_paths[middle:])
            return
        last = self.applied().orderBy(F.desc("batch")).first()
        before, attempt = last["batch"] if last else 0, f"a{uuid.uuid4().hex}"
        batches, end = {path: before + i for i, path in enumerate(file_paths, 1)}, before + len(file_paths)

        parsed = parse_lines(lines).where("reason IS NULL").drop("reason")
        accepted = dict(parsed.groupBy("file_path").count().collect())  # one row for each file
        shifts, n = [], 0
        for path in sorted(accepted, key=str.encode):  # ids run through all files in this order; here they start anew in each
            shifts.append((path, batches[path] * IDS_PER_BATCH - n))
            n += accepted[path]
        shifts = self.spark.createDataFrame(shifts, "file_path string, shift long")
        numbered = assign_impression_ids(parsed).join(F.broadcast(shifts), "file_path")
        numbered = numbered.withColumn("impression_id", F.col("impression_id") + F.col("shift"))
        batch = F.expr(f"int(impression_id div {IDS_PER_BATCH})")
        silver = self._write(clean_impressions(numbered).withColumn("batch", batch), "silver", attempt)

        touched = silver.groupBy(F.col("uid").alias("_user")).agg(F.collect_set("batch").alias("_batches"))
        of_touched = F.col("uid").eqNullSafe(F.col("_user"))
        whole = end // REWRITE_EVERY > before // REWRITE_EVERY
        states = F.array_union("_batches", F.array(F.lit(end))) if whole else F.col("_batches")
        history = self._silver().unionByName(silver) if last else silver
        updated = _journeys_after(history.join(touched, of_touched).withColumn("_batches", states))
        if whole and last:
            others = self.journeys().join(touched, of_touched, "left_anti")
            updated = others.withColumn("batch", F.lit(end)).unionByName(updated)
        self._write(updated, "user_journeys", attempt)

        is_new = F.lit(True)
        if last:
            known = self._journeys().select(F.col("uid").alias("_known"), F.lit(True).alias("_old")).distinct()
            touched, is_new = touched.join(known, F.col("_user").eqNullSafe(F.col("_known")), "left"), F.col("_old").isNull()
        users = touched.select(F.explode("_batches").alias("batch"), F.array_min("_batches").alias("_first"), is_new.alias("_new"))
        users = users.groupBy("batch").agg(F.count(F.lit(1)), F.count_if(F.col("_new") & (F.col("batch") == F.col("_first"))))
        users = {b: counts for b, *counts in users.collect()}  # one row for each file, as below
        kept, journeys = dict(silver.groupBy("batch").count().collect()), last["journeys"] if last else 0
        for path, b in batches.items():
            n_users, n_new = users.get(b, (0, 0))
            journeys += n_new
            row = (path, b, accepted.get(path, 0), kept.get(b, 0), n_users, n_new, journeys, attempt, whole and b == end)
            write_layer(self.spark.createDataFrame([row], APPLIED).coalesce(1), f"{self.root}/applied", mode="append")


def _journeys_after(touches: DataFrame) -> DataFrame:
    """Each user's journey as it stands after each batch in ``_batches``, with that ``batch``."""
    later = F.explode(F.filter("_batches", lambda b: b >= F.col("batch")))
    states = touches.withColumn("_after", later).withColumn("uid", F.struct("uid", F.col("_after").alias("batch")))
    user = F.col("uid.uid")
    gaps = F.when(user.isNotNull(), F.col("time_gaps_seconds"))  # left NULL for the NULL user
    return user_journeys(states).withColumns({"batch": F.col("uid.batch"), "time_gaps_seconds": gaps, "uid": user})


def refresh(tables: LiveTables, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Apply every landed ``.tsv`` file that isn't applied yet, in order of arrival.

    ``lines`` and ``files`` are the landed lines and the listing of the landed
    files. Returns the record of all applied files. Raises when no data file is
    listed or a header is wrong.
    """
    data_files = files.where(F.col("file_path").endswith(".tsv"))
    if data_files.isEmpty():
        raise NoDataFilesError("no landed file ends in '.tsv'")
    waiting = data_files.join(tables.applied().select("file_path"), "file_path", "left_anti")
    waiting = waiting.groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at"))
    names = [row["file_path"] for row in waiting.orderBy("arrived_at", "file_path").collect()]  # one for each new file
    for start in range(0, len(names), FILES_AT_ONCE):
        tables.apply(lines, names[start : start + FILES_AT_ONCE])
    return tables.applied().drop("attempt", "whole")
