"""Keep monthly arrears status and the tenancy summary current from a stream.

The rent ledger arrives as files of postings, corrections and re-deliveries.
The streaming query itself holds no state: a file source with checkpointed
offsets feeds ``foreachBatch``.  Each micro-batch is first reduced to the
kept posting per (tenancy, period) -- the latest ``posted_at``, then the
greatest ``entry_id`` -- which is an idempotent maximum, so re-delivered
entries change nothing and a correction wins however late it arrives.  No
watermark is used: nothing is dropped as too late.

Three tables are kept under one root: ``periods`` (kept posting per tenancy and
period), ``status`` (one row per tenancy and month) and ``summary`` (one row per
tenancy).  A batch writes only the rows that it changes, as a change folder; a read
takes the latest row of each key.  After ``MERGE_AFTER`` batches the changes are merged
into a whole table, so reads stay short.  A commit marker then names the folders in use.
After a stop, Spark replays the first uncommitted batch with the same id; it starts from
the last marker before it, so a restart neither loses nor double counts postings.

Folder names repeat in a cycle.  Writing a folder replaces what an earlier batch, also
one of an earlier run, left there, so the state never holds more than two whole tables
and the changes of three spans between merges of each kind.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.operators import ledger as L
from rentlens.schemas import TABLE_SCHEMAS
from rentlens.session import materialize

KEPT = ("posted_at", "entry_id", "tenancy_type", "account_number", "arrears_amount")
# Of rows with the same key, that with the greatest values after the key counts: the
# latest posting of a period, and the row of the latest batch elsewhere.
KEYS = {"periods": ("tenancy_ref", "period_start"), "status": ("tenancy_ref", "month"), "summary": ("tenancy_ref",)}
SCHEMAS = {
    "periods": "tenancy_ref bigint, period_start date, posted_at timestamp_ntz, entry_id bigint, "
               "tenancy_type string, account_number bigint, arrears_amount double",
    "status": "tenancy_ref bigint, month date, batch bigint, tenancy_type string, last_balance double, "
              "in_arrears int, periods bigint",
    "summary": "tenancy_ref bigint, batch bigint, tenancy_type string, total_months bigint, "
               "percentage_in_arrears double, max_consec_months bigint, longterm_arrears_num bigint, "
               "current_arrears_length bigint, last_arrears_status int",
}
#: Batches whose changes lie side by side before they are merged.
MERGE_AFTER = 16
NOTHING = {"whole": None, "changes": []}


def _latest_rows(table: str, df: DataFrame) -> DataFrame:
    """One row per key (map-side combined)."""
    keys = KEYS[table]
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("k")).select(*keys, "k.*")


def _kept_periods(postings: DataFrame) -> DataFrame:
    """Latest non-null posting per tenancy and period."""
    postings = postings.where(F.col("arrears_amount").isNotNull())
    return _latest_rows("periods", postings.select(*KEYS["periods"], *KEPT))


class LedgerStateStore:
    """Tables under ``root`` as whole tables and changes, with a commit log.

    A marker is one small file, ``_commits/b=ID``, that names the folders in use.  A log
    that was never begun means no state; a log that can't be read is an error.
    """

    def __init__(self, spark: SparkSession, root: str, merge_after: int = MERGE_AFTER):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge_after = merge_after
        self._jvm = spark.sparkContext._jvm
        self._files = self._hadoop_path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _hadoop_path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def committed(self) -> list[int]:
        log = self._hadoop_path("_commits")
        if not self._files.exists(log):
            return []
        names = [f.getPath().getName() for f in self._files.listStatus(log)]
        return sorted(int(n[2:]) for n in names if n.startswith("b="))

    def marker(self, batch_id: int | None) -> dict:
        """The folders in use as of a committed batch."""
        if batch_id is None:
            return NOTHING
        found = json.loads(self.spark.read.text(f"{self.root}/_commits/b={batch_id}").first()["value"])
        if found.keys() != NOTHING.keys():
            raise ValueError(f"{self.root} holds a state of another layout; start with an empty folder")
        return found

    def latest_before(self, batch_id: int) -> int | None:
        older = [v for v in self.committed() if v < batch_id]
        return older[-1] if older else None

    def read(self, table: str, marker: dict) -> DataFrame:
        """All rows of a table, with several per key."""
        names = [f"whole={marker['whole']}"] * (marker["whole"] is not None) + [f"change={c}" for c in marker["changes"]]
        paths = [f"{self.root}/{table}/{n}" for n in names if self._files.exists(self._hadoop_path(f"{table}/{n}"))]
        if not paths:
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(*paths)

    def latest(self, table: str) -> DataFrame:
        done = self.committed()
        if not done:
            raise FileNotFoundError(f"no committed batch under {self.root}")
        return _latest_rows(table, self.read(table, self.marker(done[-1]))).drop("batch")

    def write(self, df: DataFrame, table: str, name: str) -> None:
        columns = T._parse_datatype_string(SCHEMAS[table]).names
        df.select(columns).write.mode("overwrite").parquet(f"{self.root}/{table}/{name}")

    def commit(self, batch_id: int, marker: dict) -> None:
        part = self._hadoop_path(f"_commits/.{batch_id}")
        out = self._files.create(part, True)
        out.write(bytearray(json.dumps(marker).encode()))
        out.close()
        if not self._files.rename(part, self._hadoop_path(f"_commits/b={batch_id}")):
            raise OSError(f"the marker of batch {batch_id} can't be written under {self.root}")


def apply_batch(store: LedgerStateStore, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of postings into the three tables."""
    if batch_id in store.committed():
        return  # a replay after the commit marker was written
    old = store.marker(store.latest_before(batch_id))
    # Read the batch once; what is left of it is one row per tenancy and period.
    incoming = materialize(_kept_periods(batch))
    if incoming.isEmpty():
        return store.commit(batch_id, old)
    # Numbered since the last merge, so a name comes up again only after two more merges.
    change = f"{old['whole']}-{len(old['changes'])}"
    new = {"whole": old["whole"], "changes": [*old["changes"], change]}
    number = F.lit(batch_id).cast("long")

    store.write(incoming, "periods", f"change={change}")
    months = materialize(incoming.select("tenancy_ref", F.trunc("period_start", "month").alias("month")).distinct())
    periods = store.read("periods", new).withColumn("month", F.trunc("period_start", "month"))
    touched = _kept_periods(periods.join(months, ["tenancy_ref", "month"], "left_semi"))
    store.write(L.monthly_arrears_status(touched).withColumn("batch", number), "status", f"change={change}")
    tenancies = months.select("tenancy_ref").distinct()
    status = _latest_rows("status", store.read("status", new).join(tenancies, "tenancy_ref", "left_semi"))
    store.write(L.tenancy_arrears_summary(status).withColumn("batch", number), "summary", f"change={change}")

    if len(new["changes"]) >= store.merge_after:
        whole = 1 - (old["whole"] or 0)
        for table in SCHEMAS:
            store.write(_latest_rows(table, store.read(table, new)), table, f"whole={whole}")
        new = {"whole": whole, "changes": []}
    store.commit(batch_id, new)


def _stream_folder(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file source watches a folder; a single file is watched through its
    parent folder with a name filter."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return source, None
    return path.getParent().toString(), path.getName()


def start_ledger_stream(spark: SparkSession, source: str, state_root: str,
                        checkpoint: str, files_per_batch: int | None = None,
                        available_now: bool = True):
    """Start the stream over ledger files at ``source``; returns the query.

    ``files_per_batch`` bounds each micro-batch; ``available_now`` processes
    what is there and stops, which suits scheduled runs.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS["rent_ledger"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, name_filter = _stream_folder(spark, source)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    stream = reader.parquet(folder)
    store = LedgerStateStore(spark, state_root)
    writer = (
        stream.writeStream.foreachBatch(
            lambda df, bid: apply_batch(store, df, bid)
        )
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(spark: SparkSession, source: str, root: str,
               files_per_batch: int | None = None) -> LedgerStateStore:
    """Process every available ledger file, then return the state store."""
    query = start_ledger_stream(spark, source, f"{root}/state", f"{root}/checkpoint",
                                files_per_batch)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return LedgerStateStore(spark, f"{root}/state")
