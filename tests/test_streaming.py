"""Streaming jobs: the drained result equals the batch answer, and a restart from the
checkpoint over a grown source neither loses nor double-counts rows."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from tests.oracle import assert_same
from wikilake.plans import reference_sql
from wikilake.streaming import edits as SE
from wikilake.streaming import views as SV


def split_into_files(spark, src_table, dest_folder, name, order_col, parts, tmp):
    """Write the table as ``parts`` parquet files in ``order_col`` order, returned in order."""
    df = spark.read.parquet(src_table)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    files = []
    for i in range(1, parts + 1):
        stage = os.path.join(tmp, f"stage-{name}-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(stage)
        files.append(glob.glob(stage + "/part-*.parquet")[0])
    os.makedirs(os.path.join(dest_folder, f"{name}.parquet"), exist_ok=True)
    return files


def publish(files, dest_folder, name):
    for i, f in enumerate(files):
        os.rename(f, os.path.join(dest_folder, f"{name}.parquet", f"part-{i:05d}-{os.path.basename(f)}"))


@pytest.mark.parametrize(
    "name,job,table,order",
    [
        ("stream_daily_views", SV.stream_daily_views, "pageviews", "loaded_at"),
        ("stream_hourly_top", SV.stream_hourly_top, "pageviews", "loaded_at"),
        ("stream_edit_counts", SE.stream_edit_counts, "revisions", "rev_id"),
    ],
)
def test_stream_restart_matches_batch(spark, sf001, tmp_path, name, job, table, order):
    tables = str(tmp_path / "tables")
    files = split_into_files(spark, f"{sf001}/{table}.parquet", tables, table, order, 4, str(tmp_path))
    out = str(tmp_path / "out")
    publish(files[:2], tables, table)
    job(spark, tables, output_dir=out, max_files_per_trigger=1).count()
    publish(files[2:], tables, table)
    result = job(spark, tables, output_dir=out, max_files_per_trigger=1)
    assert_same(result, reference_sql(name), sf001)


def test_stream_late_rows_go_to_side_output(spark, sf001, tmp_path):
    out = str(tmp_path / "late")
    SV.stream_daily_views(spark, sf001, output_dir=out)
    late = spark.read.parquet(out + "/late")
    deadline = (F.floor(F.unix_seconds("hour") / 86400) + 1) * 86400 + 48 * 3600
    total = spark.read.parquet(f"{sf001}/pageviews.parquet").where(F.unix_seconds("loaded_at") > deadline).count()
    assert late.count() == total > 0


@pytest.mark.parametrize("job", [SV.stream_daily_views, SV.stream_hourly_top])
def test_view_streams_keep_no_identities_in_memory(spark, sf001, tmp_path, job):
    job(spark, sf001, output_dir=str(tmp_path / "out"))
    assert os.path.isdir(tmp_path / "out/_checkpoints/updates/commits")
    assert not os.path.exists(tmp_path / "out/_checkpoints/updates/state")


def test_a_restatement_in_a_later_batch_replaces_the_count(spark, tmp_path):
    # Made-up deliveries for the test: one count, then its restatement and an older copy.
    schema = "hour timestamp, project string, article string, access string, agent string, views long, collector string, loaded_at timestamp"
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for views, loaded in [(5, "02:00"), (3, "04:00"), (9, "03:00")]:
        row = f"timestamp'2024-12-01 00:00', 'p', 'A', 'desktop', 'user', {views}L, 'c', timestamp'2024-12-01 {loaded}'"
        spark.sql(f"select * from values ({row})").toDF(*[c.split()[0] for c in schema.split(", ")]).write.mode("append").parquet(f"{tables}/pageviews.parquet")
        result = SV.stream_daily_views(spark, tables, output_dir=out).collect()
    assert [(r["article"], r["views"]) for r in result] == [("A", 3)]
