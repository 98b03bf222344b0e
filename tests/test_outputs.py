"""Tables that jobs write besides returning their rows."""

import os

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import baskets, history, ingest, rfm


def same(a, b):
    return a.count() == b.count() and not a.exceptAll(b.select(a.columns)).count()


@pytest.mark.parametrize("job", [rfm.rfm_segmentation, baskets.per_customer_kmeans])
def test_result_is_written_and_never_overwritten(spark, data_dir, tmp_path, job):
    tables, output = os.path.join(data_dir, "sf0.001"), str(tmp_path / "table")
    found = job(spark, tables, output)
    assert found.count() > 0 and same(found, spark.read.parquet(output))
    with pytest.raises(Exception, match="already exists"):
        job(spark, tables, output)


def test_one_month_end_is_replaced_alone(spark, data_dir, tmp_path):
    tables, output = os.path.join(data_dir, "sf0.001"), str(tmp_path / "history")
    first = history.rfm_monthly_snapshots(spark, tables, output)
    whole = first.collect()
    months = sorted({row.as_of for row in whole})
    # Only the lines of one customer are left; the month that is written anew shows it.
    lines = rfm.lines_of(spark, tables)
    one = lines.where("customer_id is not null").first().customer_id
    lines.where(F.col("customer_id") == one).write.parquet(str(tmp_path / "few/invoice_lines.parquet"))
    as_of = history.monthly_scores(spark, str(tmp_path / "few")).agg(F.max("as_of")).first()[0]
    again = history.rfm_monthly_snapshots(spark, str(tmp_path / "few"), output, as_of=[as_of]).collect()
    assert {row.as_of for row in again} == set(months)
    assert [row.customer_id for row in again if row.as_of == as_of] == [one]
    assert {tuple(row) for row in again if row.as_of != as_of} == {tuple(row) for row in whole if row.as_of != as_of}


def test_ingest_appends_new_files_only(spark, data_dir, tmp_path):
    tables, output = os.path.join(data_dir, "sf0.001"), str(tmp_path / "ingest")
    found = ingest.workbook_ingest(spark, tables, output)
    lines = spark.read.parquet(f"{output}/invoice_lines")
    assert found.count() == lines.count() > 0
    assert spark.read.parquet(f"{output}/quarantine/files").count() > 0
    assert ingest.workbook_ingest(spark, tables, output).count() == 0
    assert spark.read.parquet(f"{output}/invoice_lines").count() == found.count()
