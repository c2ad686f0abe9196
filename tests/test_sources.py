"""Sources and sinks: an XML dump written and read back in both scan modes, and the
title file reader."""

from __future__ import annotations

import bz2
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import _norm
from wikilake.plans.dump import extract_titles
from wikilake.plans.topics import categorize_titles


def rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


#: Made-up dump files for the test: pages with one, two and no revisions, and one without a title.
DUMP_FILES = {
    "a.xml.bz2": """<mediawiki><siteinfo><sitename>Wiki</sitename></siteinfo>
  <page><title>Chess &amp; music</title><id>1</id>
    <revision><id>10</id><timestamp>2024-01-01T00:00:00Z</timestamp><text bytes="3">old</text></revision>
    <revision><id>11</id><timestamp>2024-02-01T00:00:00Z</timestamp><text bytes="3">new</text></revision>
  </page>
  <page><title>Football</title><id>2</id>
    <revision><id>20</id><timestamp>2024-03-01T00:00:00Z</timestamp><text>kick</text></revision>
  </page>
</mediawiki>""",
    "b.xml.bz2": """<mediawiki>
  <page><title>Caf\u00e9</title><id>3</id></page>
  <page><id>4</id><revision><id>40</id></revision></page>
</mediawiki>""",
}


def write_dump_files(folder):
    for name, text in DUMP_FILES.items():
        (folder / name).write_bytes(bz2.compress(text.encode()))
    return f"{folder}/*.xml.bz2"


def test_from_dump_files_to_labels(spark, sf001, tmp_path):
    out = tmp_path / "out"
    index = extract_titles(spark, None, str(out), dump_files=write_dump_files(tmp_path))
    assert {r["id"]: r["title"] for r in index.collect()} == {1: "Chess & music", 2: "Football", 3: "Caf\u00e9", 4: None}
    labels = categorize_titles(spark, sf001, output_dir=str(tmp_path / "labels"), title_file=f"{out}/titles")
    assert sorted(r["title"] for r in labels.collect()) == ["Caf\u00e9", "Chess & music", "Football"]
    read_back = spark.read.csv(str(tmp_path / "labels"), header=True, sep="||")
    assert rows(read_back) == rows(labels.select("title", "category"))
