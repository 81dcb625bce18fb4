"""Streamed ledger: final tables equal the batch ones, across batches and restarts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from rentlens.operators import ledger as ops
from rentlens.plans import ledger as ledger_plans, streaming as plans
from rentlens.streaming import ledger_stream as S
from tests.conftest import assert_rows_equal, data_dir


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def _split_ledger(src: str, out: str, parts: int) -> list[str]:
    """Cut the ledger file into ``parts`` files in row order (stream input)."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stream_with_restart_matches_batch(spark, scratch_dir, dataset):
    base = data_dir(dataset)
    staged = os.path.join(scratch_dir, "staged")
    source = os.path.join(scratch_dir, "source")
    os.makedirs(staged)
    os.makedirs(source)
    files = _split_ledger(os.path.join(base, "rent_ledger.parquet"), staged, 4)
    root = os.path.join(scratch_dir, "run")
    # first run sees two files, one per batch, then stops
    for f in files[:2]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    S.run_to_end(spark, source, root, files_per_batch=1)
    # the rest arrives later; the restarted stream resumes from its checkpoint
    for f in files[2:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    store = S.run_to_end(spark, source, root, files_per_batch=1)
    assert len(store.committed()) == 4

    status_cols = ["tenancy_ref", "month", "tenancy_type", "last_balance", "in_arrears", "periods"]
    expected = _rows(ledger_plans.monthly_arrears_status(spark, base), status_cols)
    assert_rows_equal(_rows(store.latest("status"), status_cols), expected)

    summary = ledger_plans.tenancy_arrears_summary(spark, base)
    cols = summary.columns
    assert_rows_equal(_rows(store.latest("summary"), cols), _rows(summary, cols))


def test_query_resumes_and_replays_change_nothing(spark, scratch_dir):
    """The registered query reads new files only; a replayed batch leaves the state as it is."""
    base, root = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "state")
    source = os.path.join(base, "rent_ledger.parquet")
    os.makedirs(source)
    staged = _split_ledger(os.path.join(data_dir("sf0.01"), "rent_ledger.parquet"), scratch_dir, 3)
    for n, path in enumerate(staged):
        os.link(path, os.path.join(source, os.path.basename(path)))
        got = plans.ledger_stream_status(spark, base, root)
        store = S.LedgerStateStore(spark, f"{root}/state")
        assert len(store.committed()) == n + 1
    cols = got.columns
    want = _rows(got, cols)
    assert_rows_equal(want, _rows(ledger_plans.monthly_arrears_status(spark, data_dir("sf0.01")), cols))
    S.apply_batch(store, spark.read.parquet(staged[-1]), store.committed()[-1])
    assert _rows(store.latest("status"), cols) == want


def test_small_batches_write_little_and_folders_are_used_again(spark, scratch_dir):
    """One posting a batch, with a new store object each time, as after restarts."""
    root = os.path.join(scratch_dir, "state")
    ledger = spark.read.parquet(os.path.join(data_dir("sf0.001"), "rent_ledger.parquet"))
    S.apply_batch(S.LedgerStateStore(spark, root, merge_after=3), ledger, 0)
    rows = ledger.where("arrears_amount is not null").orderBy("entry_id").limit(12).collect()
    folders = []
    for n, row in enumerate(rows, 1):
        # A later correction of the same period, made up for the test.
        row = row.asDict() | {"entry_id": 10**9 + n, "arrears_amount": 1000.0 + n, "posted_at": dt.datetime(2021, 1, n)}
        rows[n - 1] = row
        store = S.LedgerStateStore(spark, root, merge_after=3)
        S.apply_batch(store, spark.createDataFrame([row], ledger.schema), n)
        if n in (1, 4):
            change = store.marker(n)["changes"][-1]
            assert [spark.read.parquet(f"{root}/{t}/change={change}").count() for t in S.SCHEMAS] == [1, 1, 1]
        folders.append({t: len(os.listdir(f"{root}/{t}")) for t in S.SCHEMAS})
    assert folders[-1] == folders[-4] and folders[-1]["periods"] <= 2 + 3 * 3
    whole = ledger.union(spark.createDataFrame([[r[c] for c in ledger.columns] for r in rows], ledger.schema))
    status = ops.monthly_arrears_status(ops.effective_ledger(whole))
    for table, want in (("status", status), ("summary", ops.tenancy_arrears_summary(status))):
        assert_rows_equal(_rows(store.latest(table), want.columns), _rows(want, want.columns))


def test_other_layout_is_refused(spark, scratch_dir):
    store = S.LedgerStateStore(spark, os.path.join(scratch_dir, "state"))
    os.makedirs(f"{store.root}/_commits")
    with open(f"{store.root}/_commits/b=0", "w") as file:
        file.write('{"3": 0}')
    with pytest.raises(ValueError, match="another layout"):
        store.latest("status")


def test_unreadable_log_is_an_error(spark, scratch_dir):
    store = S.LedgerStateStore(spark, os.path.join(scratch_dir, "state"))
    assert store.committed() == []
    ledger = spark.read.parquet(os.path.join(data_dir("sf0.001"), "rent_ledger.parquet"))
    S.apply_batch(store, ledger, 0)
    # Damage the marker on purpose.
    with open(f"{store.root}/_commits/b=0", "w") as file:
        file.write("{")
    with pytest.raises(Exception):
        S.apply_batch(store, ledger, 1)
    assert store.committed() == [0]
