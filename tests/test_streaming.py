import datetime
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import cohorts as C
from cohortkit.plans import loads as LP
from cohortkit.plans import streams as SP
from cohortkit.plans.rfm import lines_of
from cohortkit.streaming import loads as L
from cohortkit.streaming import streams as S
from tests.oracle import assert_same


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_restart_matches_batch(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    lines = lines_of(spark, tables).withColumn("part", F.pmod(F.xxhash64("invoice_no", "stock_code"), F.lit(4))).cache()
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-state-")

    def land(*parts):
        for part in parts:
            lines.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(os.path.join(landing, f"load={part}"))

    def updates():
        return S.customer_month_sets(S.read_line_stream(spark, landing, files="*.parquet", files_per_batch=1))

    land(0, 1)
    run = S.start(updates(), state, available_now=False)
    run.query.processAllAvailable()
    run.query.stop()
    assert spark.read.parquet(run.log_path).select("batch_id").distinct().count() == 2
    # Half of the files arrive after the stop. Nothing may be lost or counted twice.
    land(2, 3)
    log = S.run_to_end(updates(), state)
    assert log.select("batch_id").distinct().count() == 4
    _same(S.cohort_counts_from_log(log), C.cohort_counts(spark, tables))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_jobs_match_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    _same(SP.stream_cohort_counts(spark, tables), C.cohort_counts(spark, tables))
    assert_same(SP.stream_customer_metrics(spark, tables), tables, SP.STREAM_CUSTOMER_METRICS_SQL)
    assert_same(SP.stream_monthly_active(spark, tables), tables, SP.STREAM_MONTHLY_ACTIVE_SQL)


def test_loads_in_many_runs_with_a_stop(spark, data_dir, monkeypatch):
    tables = os.path.join(data_dir, "odd")
    lines = lines_of(spark, tables)
    state = tempfile.mkdtemp(prefix="loads-")
    assert L.apply_cohort_loads(lines, state, max_loads=50) == 50

    def stop(*args):
        raise RuntimeError("stopped before the ledger entry")

    # A run that stops after writing its snapshot but before recording its loads.
    with monkeypatch.context() as m:
        m.setattr(L, "_record", stop)
        with pytest.raises(RuntimeError):
            L.apply_cohort_loads(lines, state, max_loads=30)
    done, run = L.committed(spark, state)
    assert (len(done), run) == (50, 1)
    while L.apply_cohort_loads(lines, state, max_loads=120):
        pass
    _same(L.cohort_cells(spark, state), C.cohort_retention(spark, tables))
    cstate = tempfile.mkdtemp(prefix="loads-")
    while L.apply_customer_loads(lines, cstate, max_loads=300):
        pass
    assert_same(L.customer_table(spark, cstate), tables, SP.STREAM_CUSTOMER_METRICS_SQL)


def test_exports_that_sort_before_applied_ones(spark, tmp_path):
    """Each new export counts, wherever it sorts; no export at all gives no rows."""
    schema = ("customer_id bigint, invoice_ts timestamp_ntz, quantity bigint, unit_price decimal(12,3), "
              "loaded_at timestamp_ntz, export_file string")
    day = [datetime.datetime(2024, 1, d) for d in range(1, 8)]
    price = Decimal("2.000")
    customers, cells = str(tmp_path / "customers"), str(tmp_path / "cells")
    rows = []
    for name, loaded in ((None, None), ("c", 4), ("a", 1), ("b", 3), (None, 2), ("d", 6)):
        if loaded:
            rows.append((1, day[loaded], 1, price, day[loaded], name))
        lines = spark.createDataFrame(rows, schema)
        assert L.apply_customer_loads(lines, customers) == L.apply_cohort_loads(lines, cells) == bool(loaded)
        assert [r.frequency for r in L.customer_table(spark, customers).collect()] == ([len(rows)] if rows else [])
        assert L.cohort_cells(spark, cells).count() == bool(rows)


def test_registered_incremental_jobs(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    _same(LP.cohort_incremental_update(spark, tables), C.cohort_retention(spark, tables))
    assert_same(LP.rfm_incremental_upsert(spark, tables), tables, SP.STREAM_CUSTOMER_METRICS_SQL)


def test_jobs_go_on_from_their_state(spark, data_dir, tmp_path):
    """A later run with the same state counts the new files alone; a run without news changes nothing."""
    lines = lines_of(spark, os.path.join(data_dir, "odd")).cache()
    tables = tmp_path / "tables"
    exports = [r[0] for r in lines.select("export_file").distinct().orderBy("export_file").collect()]
    early = F.col("export_file").isin(exports[::2])
    lines.where(early).coalesce(1).write.parquet(str(tables / "invoice_lines.parquet"))
    jobs = (SP.stream_customer_metrics, LP.rfm_incremental_upsert)
    before = [job(spark, str(tables), str(tmp_path / job.__name__)).count() for job in jobs]
    lines.where(~early).coalesce(1).write.mode("append").parquet(str(tables / "invoice_lines.parquet"))
    for job, count in zip(jobs, before):
        for _ in range(2):
            found = job(spark, str(tables), str(tmp_path / job.__name__))
            assert_same(found, os.path.join(data_dir, "odd"), SP.STREAM_CUSTOMER_METRICS_SQL)
        assert found.count() > count


@pytest.mark.parametrize("files", [3, 0])
def test_streams_read_a_table_of_part_files(spark, data_dir, tmp_path, files):
    """A folder of part files, and one without rows, give what the batch job gives."""
    from cohortkit.plans import cohorts, streams

    lines = spark.read.parquet(f"{data_dir}/sf0.001/invoice_lines.parquet")
    rows = lines.repartition(files) if files else lines.limit(0)
    rows.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    found = {tuple(r) for r in streams.stream_cohort_counts(spark, str(tmp_path)).collect()}
    assert found == {tuple(r) for r in cohorts.cohort_counts(spark, str(tmp_path)).collect()}
    assert bool(found) == bool(files)
    assert (streams.stream_monthly_active(spark, str(tmp_path)).count() > 0) == bool(files)
