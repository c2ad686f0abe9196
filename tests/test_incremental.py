"""Incremental jobs: equal to one run over everything, reruns change nothing, and any
batching of the input gives the same stored table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import _norm, assert_same
from wikilake.plans import incremental as INC
from wikilake.plans import reference_sql
from wikilake.plans import topics as T
from wikilake.sources.tables import read_table


def rows(df):
    return sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)


def test_merge_page_index_any_batching(spark, sf001, tmp_path):
    a = INC.merge_page_index(spark, sf001, batches=3, store=str(tmp_path / "a"))
    assert_same(a, reference_sql("merge_page_index"), sf001)
    b = INC.merge_page_index(spark, sf001, batches=1, store=str(tmp_path / "b"))
    assert rows(a) == rows(b)
    store = str(tmp_path / "c")
    pages = read_table(spark, sf001, "dump_pages")
    half = F.pmod(F.xxhash64("id"), F.lit(2))
    INC.merge_page_batch(spark, store, pages.where(half == 1), "late")
    INC.merge_page_batch(spark, store, pages.where(half == 0), "early")
    INC.merge_page_batch(spark, store, pages.where(half == 0), "early")
    assert rows(INC.read_page_index(spark, store)) == rows(a)


def test_incremental_categorize_titles(spark, sf001, tmp_path):
    store = str(tmp_path / "labels")
    got = INC.incremental_categorize_titles(spark, sf001, store=store)
    lines = read_table(spark, sf001, "title_lines")
    words = read_table(spark, sf001, "topic_words")
    once = T.lexicon_labels(T.title_file_lines(lines).distinct(), words).select("title", "category")
    assert rows(got) == rows(once)
    INC.label_new_titles(spark, store, lines, words, "again")
    assert rows(INC.read_labels(spark, store)) == rows(once)
    titles = [r[0] for r in rows(got)]
    assert len(titles) == len(set(titles))




@pytest.mark.parametrize("job", [INC.incremental_daily_views, INC.merge_page_index, INC.incremental_categorize_titles])
def test_a_run_stopped_at_its_last_write_is_made_good(spark, sf001, tmp_path, monkeypatch, job):
    append, calls = INC.append_log, []

    def stop(entries, store):
        calls.append(store)
        if len(calls) == 3:
            raise RuntimeError("made-up stop")
        append(entries, store)

    monkeypatch.setattr(INC, "append_log", stop)
    store = str(tmp_path / "stopped")
    with pytest.raises(RuntimeError, match="made-up stop"):
        job(spark, sf001, store=store)
    again = rows(job(spark, sf001, store=store))
    assert again == rows(job(spark, sf001, store=str(tmp_path / "whole")))
