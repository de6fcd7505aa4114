"""Warehouse maintenance on plain Parquet: incremental marts, type-2 history and
surrogate keys.

Parquet has no MERGE, so each operator stages its result first and then swaps
data in with operations that are safe to repeat:

* ``incremental_refresh`` rewrites only the month partitions it touches
  (dynamic partition overwrite); a rerun with the same source changes nothing.
* ``Scd2Table`` appends the versions that a run opens and closes (one partition per
  run, so a retried run overwrites its own partition) and merges them on read; a
  small run log is the commit point, so a run that dies half-way is invisible.
* ``repair_dates`` compares a mart with its rebuild and replaces only the dates that differ.
* ``KeyRegister`` numbers new keys after the greatest number so far and never changes one.
* ``assign_keys`` numbers rows in a total order without a single-partition
  window: rows are counted per order-preserving bucket of bounded size, bucket
  offsets come from a running sum over the (small) bucket table, and rows are
  numbered inside their bucket.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.sources.warehouse import list_children, making, modified_at, path_exists, remove_made


def month_key(c: Column) -> Column:
    """yyyymm of a date as an integer partition value."""
    return (F.year(c) * 100 + F.month(c)).cast("int")


def year_key(c: Column) -> Column:
    """The year of a date as an integer partition value."""
    return F.year(c).cast("int")


PERIOD_KEYS = {"month": month_key, "year": year_key}


# ---------------------------------------------------------------- incremental refresh

def write_period_partitions(df: DataFrame, path: str, partition_col: str, dynamic: bool = False) -> None:
    """Write a table partitioned by a period column with one file per period: rows
    are clustered by the partition value first, so a task never scatters small
    files over every period folder."""
    (df.repartition(partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .partitionBy(partition_col).parquet(path))


def incremental_refresh(spark: SparkSession, target: str, source: DataFrame,
                        build: Callable[[DataFrame], DataFrame], date_col: str, full_refresh: bool = False,
                        partition_col: str = "part_period", period: str = "year") -> DataFrame:
    """One run of an incremental mart keyed by ``date_col``.

    First run, an empty target, a target without any non-NULL date, or
    ``full_refresh``: the target becomes ``build(source)``. Otherwise, with M the
    greatest date in the target, rows of ``build(source)`` for dates >= M replace
    the target rows of those dates; every other target row is left as it is, so
    changes that arrive for earlier dates are not picked up (by design of the
    high-water mark). Only the partitions holding replaced dates are rewritten:
    one per ``period``, a year by default, since the mart holds one row per date.
    Returns the target as stored."""
    key = PERIOD_KEYS[period]
    has_data = path_exists(spark, target) and any(not n.startswith(("_", ".")) for n in list_children(spark, target))
    high = spark.read.parquet(target).agg(F.max(date_col)).first()[0] if has_data and not full_refresh else None
    if high is None:
        fresh = build(source).withColumn(partition_col, key(F.col(date_col)))
        write_period_partitions(fresh, target, partition_col)
    else:
        staging = making(spark, f"{target}/_staging/{uuid.uuid4().hex}")
        build(source.where(F.col(date_col) >= F.lit(high))).withColumn(partition_col, key(F.col(date_col))).write.parquet(f"{staging}/fresh")
        fresh = spark.read.parquet(f"{staging}/fresh")
        _replace_dates(spark, target, fresh, fresh, date_col, partition_col, f"{staging}/periods",
                       F.col(partition_col) >= key(F.lit(high)))
        remove_made(spark, staging)
    return spark.read.schema(fresh.schema).parquet(target).drop(partition_col)


def _replace_dates(spark: SparkSession, target: str, stale: DataFrame, fresh: DataFrame, date_col: str, partition_col: str,
                   staging: str, touched: Column) -> None:
    """Put the rows ``fresh`` in the place of all stored rows of the dates in ``stale``, NULL being a date like others. Only the
    periods for which ``touched`` holds are rewritten; one that is left without rows is emptied."""
    stored = spark.read.schema(fresh.schema).parquet(target).where(touched)
    gone = stale.select(F.col(date_col).alias("_gone")).distinct()
    kept = stored.join(gone, F.col(date_col).eqNullSafe(F.col("_gone")), "left_anti")
    write_period_partitions(fresh.unionByName(kept), staging, partition_col)
    write_period_partitions(spark.read.schema(fresh.schema).parquet(staging), target, partition_col, dynamic=True)


def repair_dates(spark: SparkSession, target: str, truth: DataFrame, date_col: str, partition_col: str = "part_period",
                 period: str = "year") -> DataFrame:
    """Make the mart stored at ``target`` equal to ``truth``, both with a row per date, and return what differed: the date, and
    every other column as ``stored_<name>`` and ``true_<name>``, NULL where that side lacks the date.

    A high-water mark leaves rows stale when changes arrive late. Only the periods that hold a stale date are rewritten. The
    report is stored beside the mart before anything changes, so a repair that fails half-way can be read and run again."""
    key, values = PERIOD_KEYS[period], [c for c in truth.columns if c != date_col]
    schema = truth.withColumn(partition_col, key(F.col(date_col))).schema
    old, new = (df.select(F.col(date_col).alias(f"{side}_date"), *[F.col(c).alias(f"{side}_{c}") for c in values], F.lit(True).alias(f"{side}_row"))
                for side, df in (("stored", spark.read.schema(schema).parquet(target)), ("true", truth)))
    same = F.lit(True)
    for c in ("row", *values):
        same = same & F.col(f"stored_{c}").eqNullSafe(F.col(f"true_{c}"))
    work = making(spark, f"{target}/_staging/{uuid.uuid4().hex}")
    old.join(new, F.col("stored_date").eqNullSafe(F.col("true_date")), "full").where(~same).select(
        F.coalesce("stored_date", "true_date").alias(date_col), *[f"stored_{c}" for c in values], *[f"true_{c}" for c in values],
        "true_row").write.parquet(f"{work}/report")
    report = spark.read.parquet(f"{work}/report")
    periods = [r[0] for r in report.select(key(F.col(date_col))).distinct().collect()]
    if periods:
        fresh = report.where("true_row").select(date_col, *[F.col(f"true_{c}").alias(c) for c in values]).withColumn(partition_col, key(F.col(date_col)))
        touched = F.col(partition_col).isin([p for p in periods if p is not None])
        _replace_dates(spark, target, report, fresh, date_col, partition_col, f"{work}/periods",
                       F.coalesce(touched, F.lit(False)) | (F.col(partition_col).isNull() if None in periods else F.lit(False)))
        left = {r[0] for r in spark.read.schema(schema).parquet(f"{work}/periods").select(partition_col).distinct().collect()}
        remove_made(spark, f"{work}/periods")
        for emptied in set(periods) - left:
            # A dynamic overwrite can't empty a period, so its rows are replaced by none.
            folder = f"{target}/{partition_col}={'__HIVE_DEFAULT_PARTITION__' if emptied is None else emptied}"
            truth.limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
    return report.drop("true_row")


# ---------------------------------------------------------------- type-2 history

class Scd2Table:
    """A type-2 history of ``columns`` keyed by ``key``; a new version opens when
    any of ``check_cols`` differs (NULL-safe) from the open version.

    Layout under ``root``: ``versions/run_seq=<n>`` holds what run n changed, ``state=open`` the
    versions that it opened and ``state=closed`` those that it closed; ``runs`` is the log
    (run_seq, run_time, open_version, fields) every reader starts from. A version is open while no later
    run has closed it, so a run writes in proportion to its changes. After ``merge_runs`` of them a run writes
    the whole open set instead, ``open_version`` names that run, and older open sets are superseded. A run is
    one partitioned write followed by one log row; until the log row lands the run is invisible, and a retried
    run overwrites its own folder."""

    def __init__(self, spark: SparkSession, root: str, key: str, columns: Sequence[str],
                 check_cols: Sequence[str], merge_runs: int = 32):
        self.spark, self.root, self.key, self.merge_runs = spark, root.rstrip("/"), key, merge_runs
        self.columns, self.check_cols = list(columns), list(check_cols)
        self.cols = [key, *self.columns, "scd_id", "updated_at", "valid_from", "valid_to"]

    # -- reading
    def _last(self):
        path = f"{self.root}/runs"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).orderBy(F.col("run_seq").desc()).select(
            "run_seq", F.col("run_time").cast("string").alias("run_time"), "open_version", "fields").first()

    def last_run(self) -> tuple[int, dt.datetime, int] | tuple[None, None, None]:
        row = self._last()
        return (row.run_seq, _as_timestamp(row.run_time), row.open_version) if row else (None, None, None)

    def _versions(self, last) -> DataFrame:
        fields = StructType.fromJson(json.loads(last.fields)).add("run_seq", "long").add("state", "string")
        return self.spark.read.schema(fields).parquet(f"{self.root}/versions").where(F.col("run_seq") <= last.run_seq)

    def _open(self, last) -> DataFrame:
        """Open versions with the run that opened them.

        The versions closed since the last whole open set are read from their own folders. Spark then knows how few they are, and need
        not shuffle the open set to leave them out."""
        opened = self._versions(last).where((F.col("run_seq") >= last.open_version) & (F.col("state") == "open")).select(*self.cols, "opened_in")
        folders = [f"{self._run_path(n)}/state=closed" for n in range(last.open_version + 1, last.run_seq + 1)]
        folders = [path for path in folders if path_exists(self.spark, path)]
        if not folders:
            return opened
        closed = self.spark.read.schema(StructType.fromJson(json.loads(last.fields))).parquet(*folders).select("scd_id", "opened_in")
        return opened.join(closed, ["scd_id", "opened_in"], "left_anti")

    def history(self) -> DataFrame:
        last = self._last()
        if last is None:
            raise ValueError(f"no snapshot run has been made under {self.root}")
        return self._versions(last).where(F.col("state") == "closed").select(*self.cols).unionByName(self._open(last).select(*self.cols))

    def current(self) -> DataFrame:
        last = self._last()
        if last is None:
            raise ValueError(f"no snapshot run has been made under {self.root}")
        return self._open(last).select(*self.cols)

    def vacuum(self, before: float) -> list[str]:
        """Remove the open sets that a later whole one has superseded since before that time (seconds since 1970), as far as this
        process made them, and return their folders. Closed versions are history and stay."""
        base = self.last_run()[2]
        runs = [int(n.removeprefix("run_seq=")) for n in list_children(self.spark, f"{self.root}/versions") if n.startswith("run_seq=")]
        if base is None or modified_at(self.spark, self._run_path(base)) > before:
            return []
        return [path for path in (f"{self._run_path(run)}/state=open" for run in sorted(runs) if run < base) if remove_made(self.spark, path)]

    # -- writing
    def no_versions(self, source: DataFrame) -> DataFrame:
        """The empty history of a source that has not had a run yet."""
        return self._version_rows(source.limit(0), F.lit(None).cast("timestamp"))

    def _version_rows(self, df: DataFrame, as_of: Column) -> DataFrame:
        return df.select(self.key, *self.columns,
                         F.md5(F.concat_ws("|", F.col(self.key).cast("string"), as_of.cast("string"))).alias("scd_id"),
                         as_of.alias("updated_at"), as_of.alias("valid_from"),
                         F.lit(None).cast("timestamp").alias("valid_to"))

    def _run_path(self, seq: int) -> str:
        return f"{self.root}/versions/run_seq={seq}"

    def _write_run(self, df: DataFrame, seq: int) -> DataFrame:
        df.select(*self.cols, "opened_in", "action", "state").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            "state").parquet(making(self.spark, self._run_path(seq)))
        return self.spark.read.schema(df.select(*self.cols, "opened_in", "action", "state").schema).parquet(self._run_path(seq))

    def _log(self, seq: int, as_of: dt.datetime, open_version: int, written: DataFrame) -> None:
        fields = written.select(*self.cols, "opened_in", "action").schema.json()
        self.spark.createDataFrame([(seq, open_version, fields)], "run_seq BIGINT, open_version BIGINT, fields STRING") \
            .select("run_seq", timestamp_lit(as_of).alias("run_time"), "open_version", "fields").write.mode("append").parquet(f"{self.root}/runs")

    def extend(self, observations: DataFrame, seen_at: str, as_of) -> None:
        """Make all runs up to ``as_of`` that were missed since the last one, in one pass. ``observations`` are
        those of ``scd2_from_observations``; runs that were made already are skipped. The open version of a key that
        was seen takes part as its first observation, so it stays open or closes as it would have."""
        last = self._last()
        seq = last.run_seq + 1 if last else 1
        seen = observations.select(self.key, *self.columns, seen_at, F.lit(seq).cast("long").alias("opened_in"))
        if last:
            seen = seen.where(F.col(seen_at) > timestamp_lit(last.run_time))
            if seen.isEmpty():
                return
            opened = self._open(last).join(seen.select(self.key).distinct(), self.key, "left_semi")
            seen = opened.select(self.key, *self.columns, F.col("valid_from").alias(seen_at), "opened_in").unionByName(seen)
        history = scd2_from_observations(seen, self.key, [*self.columns, "opened_in"], self.check_cols, seen_at)
        changed = history.where((F.col("opened_in") == seq) | F.col("valid_to").isNotNull())
        state = F.when(F.col("valid_to").isNull(), "open").otherwise("closed")
        written = self._write_run(changed.select("*", F.lit("load").alias("action"), state.alias("state")), seq)
        self._log(seq, _as_timestamp(as_of), last.open_version if last else seq, written)

    def run(self, source: DataFrame, as_of) -> int:
        """Merge one source snapshot taken at ``as_of``; returns the number of new
        versions. Rejects duplicate source keys and a run time before the last."""
        last, as_of_py = self._last(), _as_timestamp(as_of)
        as_of_ts = timestamp_lit(as_of_py)
        if last and as_of_py < _as_timestamp(last.run_time):
            raise ValueError(f"run time {as_of_py} is earlier than the last run {last.run_time}")
        seq = last.run_seq + 1 if last else 1
        # Counted where the join needs the rows anyway, by key.
        copies = F.count(F.lit(1)).over(Window.partitionBy(self.key))
        src = source.select(self.key, *[F.col(c).alias(f"_s_{c}") for c in self.columns], copies.alias("_copies"))
        opened = self._open(last) if last else self.no_versions(source).withColumn("opened_in", F.lit(0).cast("long"))
        same = F.lit(True)
        for c in self.check_cols:
            same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        known = F.col("valid_from").isNotNull()
        action = F.when(F.col("_copies") > 1, "repeated").when(F.col("_copies").isNull(), "keep").when(~known, "new").when(same, "keep").otherwise("change")
        merge = last is not None and seq - last.open_version >= self.merge_runs
        flagged = opened.join(src, self.key, "full").withColumn("action", action)
        # A changed key gives two rows, the version that closes and the one that opens.
        rows = flagged.withColumn("state", F.explode(F.when(F.col("action") == "change", F.array(F.lit("closed"), F.lit("open"))).otherwise(F.array(F.lit("open")))))
        fresh = F.col("action").isin("new", "change", "repeated") & (F.col("state") == "open")
        new = {f.name: f for f in self._version_rows(source.limit(0), as_of_ts).schema}
        scd_id = F.md5(F.concat_ws("|", F.col(self.key).cast("string"), as_of_ts.cast("string")))
        own = {**{c: F.col(f"_s_{c}") for c in self.columns}, "scd_id": scd_id, "updated_at": as_of_ts, "valid_from": as_of_ts,
               "opened_in": F.lit(seq).cast("long")}
        changes = rows.where(F.lit(merge) | (F.col("action") != "keep")).select(
            self.key, *[F.when(fresh, value).otherwise(F.col(c)).alias(c) for c, value in own.items()],
            F.when(F.col("state") == "closed", as_of_ts).cast(new["valid_to"].dataType).alias("valid_to"), "action", "state")
        written = self._write_run(changes, seq)
        counts = {(r.action, r.state): r["count"] for r in written.groupBy("action", "state").count().collect()}
        if ("repeated", "open") in counts:
            raise ValueError(f"source has duplicate {self.key} values")
        opened_now = counts.get(("new", "open"), 0) + counts.get(("change", "open"), 0)
        self._log(seq, as_of_py, seq if merge or not last else last.open_version, written)
        return opened_now


def timestamp_lit(value) -> Column:
    """A time of the session's time zone. It is passed as text: Spark reads a Python datetime without a zone in
    that of the driver machine."""
    return F.lit(str(value)).cast("timestamp")


def _as_timestamp(value) -> dt.datetime:
    """A run time given as datetime, date or ISO text, as a naive datetime in the session's time zone."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def scd2_from_observations(observations: DataFrame, key: str, columns: Sequence[str], check_cols: Sequence[str],
                           seen_at: str) -> DataFrame:
    """The history that successive snapshot runs would build, computed in one pass.

    ``observations`` hold one row per key and run at which the key's source row
    may have changed (``seen_at`` is the run time). A version opens at the first
    observation of a key and whenever a checked column differs (NULL-safe) from
    the previous observation; it closes when the next version opens."""
    w = Window.partitionBy(key).orderBy(seen_at)
    changed = F.lit(False)
    for c in check_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(seen_at).over(w).isNull()
    versions = observations.withColumn("_open", first | changed).where("_open")
    wv = Window.partitionBy(key).orderBy(seen_at)
    return versions.select(
        key, *columns,
        F.md5(F.concat_ws("|", F.col(key).cast("string"), F.col(seen_at).cast("string"))).alias("scd_id"),
        F.col(seen_at).alias("updated_at"), F.col(seen_at).alias("valid_from"),
        F.lead(seen_at).over(wv).alias("valid_to"))


# ---------------------------------------------------------------- surrogate keys

def assign_keys(df: DataFrame, date_col: str, key_col: str, start: int = 1, loaded_at=None,
                sk_col: str = "sk", block_size: int = 1 << 16, first_by: str | None = None) -> DataFrame:
    """Consecutive keys start, start+1, ... in the order (date ascending with NULL
    last, key ascending), plus a constant load time. ``first_by`` names a column that goes before the
    date and, like it, has few values.

    Rows are grouped into buckets (date, key // block_size) that follow the same
    order and hold at most ``block_size`` keys each. Offsets come in two steps: a
    running sum over dates (as many rows as the calendar has days) and, per date,
    one over its blocks. Rows are numbered inside their bucket, so no task ever
    sees more than one bucket's rows, however skewed the dates are."""
    b_null = F.col(date_col).isNull().cast("int").alias("_b_null")
    b_date = F.coalesce(F.col(date_col), F.lit("1970-01-01").cast("date")).alias("_b_date")
    b_block = F.floor(F.col(key_col) / F.lit(block_size)).cast("bigint").alias("_b_block")
    keyed = df.select("*", b_null, b_date, b_block)
    buckets = [*([first_by] if first_by else []), "_b_null", "_b_date", "_b_block"]
    counts = keyed.groupBy(*buckets).agg(F.count(F.lit(1)).alias("_n"))
    dates, before = buckets[:-1], (Window.unboundedPreceding, -1)
    per_date = counts.groupBy(*dates).agg(F.sum("_n").alias("_d")).select(*dates, F.coalesce(
        F.sum("_d").over(Window.orderBy(*dates).rowsBetween(*before)), F.lit(0)).alias("_earlier"))
    in_date = F.sum("_n").over(Window.partitionBy(*dates).orderBy("_b_block").rowsBetween(*before))
    offsets = counts.join(per_date, dates).select(
        *buckets, (F.col("_earlier") + F.coalesce(in_date, F.lit(0))).alias("_offset"))
    rn = F.row_number().over(Window.partitionBy(*buckets).orderBy(key_col))
    out = (keyed.join(offsets, buckets)
           .withColumn(sk_col, (F.lit(start) + F.col("_offset") + rn - F.lit(1)).cast("bigint")))
    if loaded_at is not None:
        out = out.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))
    return out.drop("_b_null", "_b_date", "_b_block", "_offset")


class KeyRegister:
    """Surrogate keys that outlive a load. Each load appends the keys that are new to it, so no stored row is ever
    rewritten, and a load that was interrupted starts again from the numbers of the last complete one."""

    def __init__(self, spark: SparkSession, path: str, key: str, sk: str):
        self.spark, self.path, self.key, self.sk = spark, path.rstrip("/"), key, sk

    def _loads(self) -> list[int]:
        return sorted(int(n.removeprefix("load=")) for n in list_children(self.spark, self.path)
                      if n.startswith("load=") and path_exists(self.spark, f"{self.path}/{n}/_SUCCESS"))

    def read(self) -> DataFrame | None:
        """All registered keys ``(key, sk, loaded_at)``, or None before the first load."""
        loads = self._loads()
        return self.spark.read.parquet(*[f"{self.path}/load={n}" for n in loads]) if loads else None

    def load(self, source: DataFrame, date_col: str, loaded_col: str) -> DataFrame:
        """Register the keys of ``source`` that are new, and return the whole register. Numbers follow the time of the load, then the
        date (NULL last), then the key, so loads that were missed can be made in one pass. A source without new keys changes
        nothing."""
        known, start, new = self.read(), 1, source.select(self.key, date_col, loaded_col)
        if known is not None:
            new = new.join(known.select(self.key), self.key, "left_anti")
            if new.isEmpty():
                return known
            start = (known.agg(F.max(self.sk)).first()[0] or 0) + 1
        assign_keys(new, date_col, self.key, start, sk_col=self.sk, first_by=loaded_col).select(
            self.key, self.sk, F.col(loaded_col).alias("loaded_at")).write.mode("overwrite").parquet(
            f"{self.path}/load={max(self._loads(), default=0) + 1}")
        return self.read()
