"""Structured Streaming loads over landing folders.

* ``stream_append_load`` applies a row transformation to every newly landed
  extract file exactly once: the file source records processed files in the
  checkpoint and the Parquet sink commits each batch in its own log, so a rerun
  or a restart after a stop neither loses nor repeats rows.
* ``stream_daily_orders`` keeps the daily-orders mart current from a stream of
  order change rows. Each micro-batch is first landed under its batch id (an
  overwrite, so a replayed batch lands the same rows again); state (latest version
  per order, orders per date and customer) is a log to which a batch appends what it
  changes, and the mart (one row per date, small) is written as a new version named
  after the batch.

Every run uses ``trigger(availableNow=True)``: it processes what has landed, in
bounded batches, and stops, which suits scheduled loads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.json import allow_repeated_names
from lakeshore.plans.payloads import flatten_order_payloads
from lakeshore.sources.warehouse import list_children, making, modified_at, path_exists, remove_made


def read_landing(spark: SparkSession, landing: str, schema: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.format(fmt).schema(schema)
    if fmt == "csv":
        r = r.option("header", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(landing)


def stream_append_load(spark: SparkSession, landing: str, schema: str, target: str, checkpoint: str,
                       transform: Callable[[DataFrame], DataFrame], fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Transform every newly landed file once and append the rows to ``target``."""
    q = (transform(read_landing(spark, landing, schema, fmt, max_files_per_trigger))
         .writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(target))
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return spark.read.parquet(target)


def stream_flatten_payloads(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Flatten order payloads as they land; each landed row reaches the sink once."""
    allow_repeated_names(spark)
    return stream_append_load(spark, landing, "order_id BIGINT, raw_payload STRING", target, checkpoint,
                              flatten_order_payloads, max_files_per_trigger=max_files_per_trigger)


def _latest_version(spark: SparkSession, mart_root: str, before: int | None = None) -> int | None:
    versions = [int(n[2:]) for n in list_children(spark, mart_root) if n.startswith("v=")]
    if before is not None:
        versions = [v for v in versions if v < before]
    return max(versions) if versions else None


def read_mart(spark: SparkSession, mart_root: str) -> DataFrame:
    """The newest version of a mart kept by ``stream_daily_orders``."""
    v = _latest_version(spark, mart_root)
    if v is None:
        raise ValueError(f"no mart version under {mart_root}")
    return spark.read.parquet(f"{mart_root}/v={v}")


class StateLog:
    """State kept as a log: batch n appends what it changes as ``new=<n>``, and every ``merge_batches`` the whole state is written as
    ``all=<n>``, which supersedes what came before. A batch reads only folders of earlier batches and writes only its own, so it can be
    replayed at any time. ``merge`` leaves one entry of each key; within a folder, keys are unique already."""

    def __init__(self, spark: SparkSession, root: str, columns: list[str], merge: Callable[[DataFrame], DataFrame], merge_batches: int = 16):
        self.spark, self.root, self.columns, self.merge, self.merge_batches = spark, root, columns, merge, merge_batches

    def _batches(self, kind: str, before: int) -> list[int]:
        return sorted(int(n.split("=")[1]) for n in list_children(self.spark, self.root) if n.startswith(f"{kind}=") and int(n.split("=")[1]) < before)

    def read(self, before: int, having: DataFrame | None = None, on: str | Column | None = None) -> DataFrame | None:
        """The state ahead of a batch, only as far as it matches a row of ``having``, if given; None if there is no state."""
        whole = self._batches("all", before)[-1:]
        paths = [f"{self.root}/all={n}" for n in whole] + [f"{self.root}/new={n}" for n in self._batches("new", before) if not whole or n > whole[0]]
        if not paths:
            return None
        entries = self.spark.read.parquet(*paths).select(*self.columns)
        if having is not None:
            entries = entries.join(having, on, "left_semi")
        return self.merge(entries) if len(paths) > 1 else entries

    def append(self, changes: DataFrame, batch: int) -> DataFrame:
        """Store the changes of a batch and return them as stored."""
        changes.write.mode("overwrite").parquet(making(self.spark, f"{self.root}/new={batch}"))
        whole = self._batches("all", batch)[-1:] or [-1]
        if len([n for n in self._batches("new", batch + 1) if n > whole[0]]) >= self.merge_batches:
            self.read(batch + 1).write.mode("overwrite").parquet(making(self.spark, f"{self.root}/all={batch}"))
        return self.spark.read.schema(changes.schema).parquet(f"{self.root}/new={batch}")

    def vacuum(self, before: float) -> list[str]:
        """Remove what the newest whole state has superseded since before that time (seconds since 1970), as far as this process made
        it, and return the folders."""
        whole = self._batches("all", 1 << 62)[-1:]
        if not whole or modified_at(self.spark, f"{self.root}/all={whole[0]}") > before:
            return []
        old = [f"{self.root}/all={n}" for n in self._batches("all", whole[0])] + [f"{self.root}/new={n}" for n in self._batches("new", whole[0] + 1)]
        return [path for path in old if remove_made(self.spark, path)]


def order_state(spark: SparkSession, root: str, merge_batches: int = 16) -> tuple[StateLog, StateLog]:
    """The two logs behind the streaming daily-orders mart: the latest version of each order, and the orders per date and customer."""
    newest = Window.partitionBy("id").orderBy(F.col("updated_at").desc())
    latest = StateLog(spark, f"{root}/latest", ["id", "user_id", "order_date", "updated_at"],
                      lambda rows: rows.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn"), merge_batches)
    counts = StateLog(spark, f"{root}/counts", ["order_date", "user_id", "n"],
                      lambda rows: rows.groupBy("order_date", "user_id").agg(F.sum("n").alias("n")).where("n <> 0"), merge_batches)
    return latest, counts


def vacuum_daily_orders(spark: SparkSession, root: str, before: float) -> list[str]:
    """Remove superseded state and mart versions under ``root``. Landed batches and the stream's progress stay."""
    versions = sorted(int(n[2:]) for n in list_children(spark, f"{root}/mart") if n.startswith("v="))
    old = [f"{root}/mart/v={v}" for v in versions[:-1]] if versions and modified_at(spark, f"{root}/mart/v={versions[-1]}") <= before else []
    return [path for path in old if remove_made(spark, path)] + [path for log in order_state(spark, root) for path in log.vacuum(before)]


def daily_orders_batch(spark: SparkSession, root: str, merge_batches: int = 16) -> Callable[[DataFrame, int], None]:
    """The foreachBatch function of the streaming daily-orders mart under ``root``.

    The newest version of each order in the batch replaces an older one in the state: the log of orders gets the new version, that of
    counts -1 for the old (date, customer) and +1 for the new one. The mart rows of the dates touched are rebuilt from the counts. So a
    batch writes in proportion to its own rows and the number of dates; repeats and old versions change nothing."""
    latest, counts = order_state(spark, root, merge_batches)
    mart_root = f"{root}/mart"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/landed/batch_id={batch_id}")
        landed = spark.read.schema(batch.schema).parquet(f"{root}/landed/batch_id={batch_id}").select(*latest.columns)
        newest = latest.merge(landed)
        known = latest.read(batch_id, newest.select("id"), "id")
        if known is None:
            known = newest.limit(0)
        before = known.select("id", F.col("user_id").alias("old_user"), F.col("order_date").alias("old_date"), F.col("updated_at").alias("old_time"))
        changed = latest.append(newest.join(before, "id", "left").where(F.col("old_time").isNull() | (F.col("updated_at") > F.col("old_time"))), batch_id)
        if changed.isEmpty():
            return
        moved = changed.select(F.stack(
            F.lit(2), "order_date", "user_id", F.lit(1), "old_date", "old_user", F.when(F.col("old_time").isNotNull(), -1).otherwise(0),
        ).alias("order_date", "user_id", "n")).where("n <> 0")
        deltas = counts.append(moved.groupBy("order_date", "user_id").agg(F.sum("n").alias("n")).where("n <> 0"), batch_id)
        touched = deltas.select(F.col("order_date").alias("_d")).distinct()
        on_date = F.col("order_date").eqNullSafe(F.col("_d"))
        previous = _latest_version(spark, mart_root, before=batch_id)
        held = counts.read(batch_id + 1) if previous is None else counts.read(batch_id + 1, touched, on_date)
        fresh = held.groupBy("order_date").agg(
            F.sum("n").cast("bigint").alias("daily_order_count"), F.count("user_id").cast("bigint").alias("unique_customers"))
        if previous is not None:
            fresh = fresh.unionByName(spark.read.parquet(f"{mart_root}/v={previous}").join(touched, on_date, "left_anti"))
        fresh.write.mode("overwrite").parquet(making(spark, f"{mart_root}/v={batch_id}"))

    return process


def stream_daily_orders(spark: SparkSession, landing: str, root: str, checkpoint: str,
                        schema: str = "id BIGINT, user_id BIGINT, order_date DATE, status STRING, "
                                      "updated_at TIMESTAMP",
                        max_files_per_trigger: int | None = None, merge_batches: int = 16) -> DataFrame:
    """Process the landed order change rows and return the current mart."""
    q = (read_landing(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
         .writeStream.foreachBatch(daily_orders_batch(spark, root, merge_batches))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    if not path_exists(spark, f"{root}/mart"):
        return spark.createDataFrame([], "order_date DATE, daily_order_count BIGINT, unique_customers BIGINT")
    return read_mart(spark, f"{root}/mart").select("order_date", "daily_order_count", "unique_customers")
