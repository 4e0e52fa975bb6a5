"""Streaming jobs: answering lookups, alerting on misses, quarantining and applying host changes.

Each job reads its source as a stream of Parquet files and keeps its progress in
a checkpoint folder. Every micro-batch writes to a folder of its own, which a
replay overwrites, so a stopped job restarts without losing or repeating output.
A re-sent row repeats its time stamp; it is recognised by comparing a batch with
what earlier batches wrote for the same days, however late it comes. Only those
days are read, so the work of a batch does not grow with the history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from fleetbook.operators import intake as I
from fleetbook.operators.lookups import answer, missed_lookup_alerts, utc_day
from fleetbook.operators.positions import with_position
from fleetbook.sources.store import exists, names, place
from fleetbook.sources.tables import schema_of

NO_DAY = dt.date(1970, 1, 1)
ALL_BATCHES = 1 << 62


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of a table in ``folder``: its part files, or one Parquet file of its name.

    Spark streams folders only, so a lone file is picked from the parent folder by name.
    A folder without such a table receives the table's files itself.
    """
    reader = spark.readStream.schema(schema_of(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{folder.rstrip('/')}/{table}.parquet"
    store, at = place(spark, path)
    if not store.exists(at):
        return reader.parquet(folder)
    if store.getFileStatus(at).isFile():
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.parquet(path)


def start(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Apply a function to each micro-batch until all input that is there now is done."""
    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _day(time: Column) -> Column:
    return F.coalesce(utc_day(time), F.lit(NO_DAY))


def _earlier(spark: SparkSession, out: str, schema: StructType, batch_id: int) -> DataFrame:
    """What the batches before this one wrote."""
    full = StructType([*schema.fields]).add("batch", LongType())
    if not exists(spark, out):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(out).where(F.col("batch") < batch_id)


def _days_of(rows: DataFrame) -> list[dt.date]:
    """The days of some rows. As plain values they let Spark skip the folders of all other days."""
    return [row[0] for row in rows.select("day").distinct().collect()]


def _finished(spark: SparkSession, folder: str, before: int = ALL_BATCHES) -> int | None:
    """The last batch before a number that has written its whole folder, if any."""
    numbers = [int(name.partition("=")[2]) for name in names(spark, folder) if name.startswith("batch=")]
    return next((n for n in sorted(numbers, reverse=True)
                 if n < before and exists(spark, f"{folder}/batch={n}/_SUCCESS")), None)


def write_new(batch: DataFrame, batch_id: int, key: str, out: str,
              finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Write the rows (with a ``day``) whose key no earlier batch wrote, after ``finish``."""
    keys = batch.select("day", key)
    earlier = _earlier(batch.sparkSession, out, keys.schema, batch_id).where(F.col("day").isin(_days_of(batch)))
    # Spread first: few rows are sent again, and looking for copies within an input split would sort it whole.
    fresh = batch.repartition(key).dropDuplicates([key]).join(earlier, ["day", key], "left_anti")
    # The writer sorts by day; in a stage of its own that doesn't add to the memory of the joins before.
    finish(fresh).hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(f"{out}/batch={batch_id}")


def read_output(spark: SparkSession, out: str) -> DataFrame:
    """All rows that a job has written, without the columns of its folders."""
    return spark.read.parquet(out).drop("batch", "day")


def run_host_lookups(spark: SparkSession, source: str, answers: DataFrame, out: str, checkpoint: str,
                     files_per_batch: int | None = None) -> StreamingQuery:
    """Answer each host request once.

    ``answers`` is a static table (target, found, vars_json) taken from a
    snapshot; misses get found false and {}.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        requests = (batch.where(F.col("kind") == "host")
                    .select("request_id", "target", _day(F.col("requested_at")).alias("day")))
        # Often requested addresses are answered from a broadcast; the raw requests show which those are.
        write_new(requests, batch_id, "request_id", out, lambda fresh: answer(fresh, answers, True, requests)
                  .select("request_id", "target", "found", "vars_json", "day"))

    return start(read_stream(spark, source, "inv_lookups", files_per_batch), apply, checkpoint)


def run_quarantine(spark: SparkSession, source: str, out: str, checkpoint: str,
                   files_per_batch: int | None = None) -> StreamingQuery:
    """Write each invalid change once, with the first check it fails."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        invalid = (batch.withColumn("reason", I.quarantine_reason()).where(F.col("reason").isNotNull())
                   .select("change_id", "host", "reason", _day(F.col("received_at")).alias("day")))
        write_new(invalid, batch_id, "change_id", out)

    return start(read_stream(spark, source, "inv_host_intake", files_per_batch), apply, checkpoint)


class MissedLookupAlerts:
    """Alerts on requested addresses that miss the inventory, one per address and day.

    A day is complete once a request ``delay_days`` later has come; its alerts are then
    published and never change. Missed requests that come for a published day go to a
    table of their own. ``close`` publishes the remaining days of an input that has ended.

    ``days/batch=<id>`` holds one row for each day with misses and says whether its alerts are
    out, so a batch reads only the missed requests of the days that it publishes.
    """

    MISSED = "request_id BIGINT, target STRING, requested_at TIMESTAMP, client STRING, day DATE"
    ALERTS = "target STRING, first_at TIMESTAMP, n_requests BIGINT, n_clients BIGINT, alert_day DATE"
    DAYS = "day DATE, published BOOLEAN"

    def __init__(self, spark: SparkSession, root: str, answers: DataFrame, delay_days: int = 2):
        self.spark, self.root, self.delay = spark, root.rstrip("/"), dt.timedelta(days=delay_days)
        self.known = answers.select("target")

    def _missed(self, before: int) -> DataFrame:
        return _earlier(self.spark, f"{self.root}/missed", StructType.fromDDL(self.MISSED), before)

    def _days(self, last: int | None) -> dict[dt.date, bool]:
        """Each day with misses up to a batch, and whether its alerts are out."""
        closed = [name for name in names(self.spark, f"{self.root}/days") if name.startswith("batch=-")]
        folders = closed + ([] if last is None or last < 0 else [f"batch={last}"])
        days: dict[dt.date, bool] = {}
        if folders:
            paths = [f"{self.root}/days/{name}" for name in folders]
            for day, published in self.spark.read.schema(self.DAYS).parquet(*paths).collect():
                days[day] = published or days.get(day, False)
        return days

    def _publish(self, missed: DataFrame, days: dict[dt.date, bool], due: list[dt.date], batch_id: int) -> None:
        """Write the alerts of the days that are due, then the state of all days."""
        if due:
            alerts = missed_lookup_alerts(missed.where(F.col("day").isin(due)).drop("day", "batch"))
            alerts.withColumn("alert_day", F.col("day")).write.mode("overwrite") \
                .partitionBy("day").parquet(f"{self.root}/alerts/batch={batch_id}")
        state = sorted((days | dict.fromkeys(due, True)).items())
        self.spark.createDataFrame(state, self.DAYS).coalesce(1).write.mode("overwrite") \
            .parquet(f"{self.root}/days/batch={batch_id}")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        requests = batch.where(F.col("kind") == "host").withColumn("day", _day(F.col("requested_at")))
        columns = StructType.fromDDL(self.MISSED).names
        write_new(requests.join(self.known, "target", "left_anti").select(*columns), batch_id, "request_id",
                  f"{self.root}/missed")
        missed = self._missed(batch_id + 1)
        written = missed.where(F.col("batch") == batch_id)
        days = self._days(_finished(self.spark, f"{self.root}/days", batch_id))
        late = [day for day in _days_of(written) if days.setdefault(day, False)]
        written.where(F.col("day").isin(late)).select(*columns) \
            .write.mode("overwrite").parquet(f"{self.root}/late/batch={batch_id}")
        newest = requests.agg(F.max("day")).first()[0]
        due = [day for day, published in days.items()
               if not published and newest is not None and day < newest - self.delay]
        self._publish(missed, days, due, batch_id)

    def close(self) -> None:
        """Publish what is left; a stream that goes on later adds only new days."""
        last = _finished(self.spark, f"{self.root}/days")
        days = self._days(last)
        due = [day for day, published in days.items() if not published]
        if due:
            number = -1
            while exists(self.spark, f"{self.root}/days/batch={number}"):
                number -= 1
            self._publish(self._missed(last + 1), days, due, number)

    def alerts(self) -> DataFrame:
        return _earlier(self.spark, f"{self.root}/alerts", StructType.fromDDL(self.ALERTS), ALL_BATCHES).select(
            "target", F.col("alert_day").alias("day"), "first_at", "n_requests", "n_clients")


def run_missed_alerts(spark: SparkSession, source: str, alerts: MissedLookupAlerts, checkpoint: str,
                      files_per_batch: int | None = None) -> StreamingQuery:
    return start(read_stream(spark, source, "inv_lookups", files_per_batch), alerts.apply, checkpoint)


class HostTableUpserter:
    """A host table that a stream of changes is merged into.

    The table is split into ``parts`` by a hash of the address. A micro-batch writes anew only the
    parts that its changes touch (``table/batch=<id>/part=<n>``), and then which batch holds the
    current rows of each part (``parts/batch=<id>``); only that makes the batch count, so a batch
    that was stopped half-way is simply applied again. The table starts as ``initial_hosts``.

    Each row keeps the latest change that was applied to it. Deleted hosts stay as hidden rows, and so
    do deletes of unknown addresses: a late or re-sent change that is older has no effect, and no id is
    given twice. ``parts`` must stay the same for a table; a part should fit into a few tasks.
    """

    APPLIED = "STRUCT<changed_at: TIMESTAMP, change_id: BIGINT>"
    ROWS = ("id BIGINT, host STRING, hostname STRING, variables STRING, enabled INT, deleted BOOLEAN, "
            f"applied {APPLIED}")
    PARTS = "part INT, batch BIGINT, top_id BIGINT"

    def __init__(self, spark: SparkSession, root: str, initial_hosts: DataFrame, parts: int = 32):
        self.spark, self.root, self.initial = spark, root.rstrip("/"), initial_hosts
        self.part = F.pmod(F.xxhash64("host"), F.lit(parts)).cast("int")

    def _parts(self, before: int = ALL_BATCHES) -> list[Row] | None:
        """Where the current rows of each part are: one row for each part, or None before the first batch."""
        last = _finished(self.spark, f"{self.root}/parts", before)
        if last is None:
            return None
        return self.spark.read.schema(self.PARTS).parquet(f"{self.root}/parts/batch={last}").collect()

    def _table(self, parts: list[Row]) -> DataFrame:
        paths = [f"{self.root}/table/batch={p.batch}/part={p.part}" for p in parts]
        return self.spark.read.schema(self.ROWS).parquet(*paths) if paths else self.spark.createDataFrame([], self.ROWS)

    def _write(self, rows: DataFrame, batch_id: int, untouched: list[Row]) -> None:
        """Write whole parts of the table, then where all parts are now."""
        folder = f"{self.root}/table/batch={batch_id}"
        rows.withColumn("part", self.part).hint("rebalance", F.col("part")) \
            .write.mode("overwrite").partitionBy("part").parquet(folder)
        written = (self.spark.read.schema(f"{self.ROWS}, part INT").parquet(folder).groupBy("part")
                   .agg(F.lit(batch_id).cast("bigint").alias("batch"), F.max("id").alias("top_id")))
        self.spark.createDataFrame(untouched, self.PARTS).unionByName(written).coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.root}/parts/batch={batch_id}")

    def hosts(self) -> DataFrame:
        """The current host table."""
        parts = self._parts()
        rows = self.initial if parts is None else self._table(parts).where(~F.col("deleted"))
        return rows.select(*I.HOST_COLUMNS)

    def _merged(self, rows: DataFrame, winners: DataFrame, top_id: int) -> DataFrame:
        """Rows of the table after the winning change of each address, new addresses included."""
        change = winners.select("host", F.struct("changed_at", "change_id").alias("_applied"),
                                *[F.col(c).alias(f"_{c}") for c in ("op", "hostname", "variables", "enabled")])
        newer = F.col("_applied").isNotNull() & (F.col("applied").isNull() | (F.col("_applied") > F.col("applied")))
        value = lambda c: F.when(newer & (F.col("_op") == "upsert"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c)
        known = rows.join(change, "host", "left").select(
            "id", "host", value("hostname"), value("variables"), value("enabled"),
            F.when(newer, F.col("_op") == "delete").otherwise(F.col("deleted")).alias("deleted"),
            F.when(newer, F.col("_applied")).otherwise(F.col("applied")).alias("applied"))
        new = with_position(change.join(rows.select("host"), "host", "left_anti"), [F.col("host").asc()]).select(
            (F.col("pos") + top_id).alias("id"), "host", F.col("_hostname").alias("hostname"),
            F.col("_variables").alias("variables"), F.col("_enabled").alias("enabled"),
            (F.col("_op") == "delete").alias("deleted"), F.col("_applied").alias("applied"))
        return known.unionByName(new)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if exists(self.spark, f"{self.root}/parts/batch={batch_id}/_SUCCESS"):
            return
        parts = self._parts(batch_id)
        if parts is None:
            first = self.initial.select(*I.HOST_COLUMNS, F.lit(False).alias("deleted"),
                                        F.lit(None).cast(self.APPLIED).alias("applied"))
            self._write(first, -1, [])
            parts = self._parts(batch_id)
        # Several outputs come from the batch: read and de-duplicate it once.
        changes = I.changes(batch).persist()
        try:
            changes.where(F.col("reason").isNotNull()).select("change_id", "host", "reason") \
                .write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")
            winners = I.winning_changes(changes.where(F.col("reason").isNull()))
            touched = {row[0] for row in winners.select(self.part).distinct().collect()}
            rows = self._table([p for p in parts if p.part in touched])
            top_id = max((p.top_id for p in parts if p.top_id is not None), default=0)
            self._write(self._merged(rows, winners, top_id), batch_id, [p for p in parts if p.part not in touched])
        finally:
            changes.unpersist()


def run_intake_upsert(spark: SparkSession, source: str, upserter: HostTableUpserter, checkpoint: str,
                      files_per_batch: int | None = None) -> StreamingQuery:
    return start(read_stream(spark, source, "inv_host_intake", files_per_batch), upserter.apply, checkpoint)
