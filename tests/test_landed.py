"""The CSV dialect detection and record parser against plain-Python versions of the rules."""

from __future__ import annotations

import collections
import csv
import re
from lakestrata.sources import landed
from lakestrata.sources.tables import read_source

CANDIDATES = ["\x01", "\t", ",", ";", "|"]


def _kind(path: str):
    name = path.rsplit("/", 1)[-1]
    if name[:1] in "_.":
        return None
    bare = re.sub(r"\.gz$", "", name.lower())
    ext = bare.rsplit(".", 1)[-1] if "." in bare else ""
    return "csv" if ext in ("csv", "tsv", "txt") else ext


def _files(spark, sf):
    rows = read_source(spark, sf, "landed_lines").collect()
    files = collections.defaultdict(list)
    for r in rows:
        if _kind(r.path) == "csv":
            files[r.path].append((r.line_no, r.line))
    return {p: [l for _, l in sorted(v)] for p, v in files.items()}


def _delimiters(files):
    by_folder = collections.defaultdict(list)
    for p, lines in files.items():
        by_folder[p.rsplit("/", 1)[0]] += [l for l in lines if l]
    out = {}
    for folder, lines in by_folder.items():
        bare = [re.sub(r'"[^"]*("|$)', "", l) for l in lines]
        scores = []
        for c in CANDIDATES:
            counts = collections.Counter(b.count(c) for b in bare if b.count(c) > 0)
            scores.append(max(counts.values(), default=0))
        best = max(range(5), key=lambda i: (scores[i], -i))
        out[folder] = (CANDIDATES[best] if scores[best] > 0 else ",", scores[best])
    return out


def test_split_line_honours_quotes(spark):
    df = spark.createDataFrame([('a;"b;c";;"d""e"', ";"), ('x|y', "|"), ("1\t2", "\t"), ("p\x01q", "\x01")],
                               "line string, d string")
    out = [r.f for r in df.select(landed.split_line(df.line, df.d).alias("f")).collect()]
    assert out == [["a", "b;c", None, 'd"e'], ["x", "y"], ["1", "2"], ["p", "q"]]


def test_headerless_files_are_detected(spark):
    lines = spark.createDataFrame(
        [("raw/t/b/a.csv", 1, "1,x"), ("raw/t/b/a.csv", 2, "2,y"),
         ("raw/t/b/h.csv", 1, "id,name"), ("raw/t/b/h.csv", 2, "3,z"), ("raw/t/b/o.csv", 1, "id,name")],
        "path string, line_no bigint, line string")
    delims = landed.detect_delimiters(lines)
    got = {r.path: r.has_header for r in landed.detect_headers(lines, delims).collect()}
    assert got == {"raw/t/b/a.csv": False, "raw/t/b/h.csv": True, "raw/t/b/o.csv": True}
    records = landed.parse_records(lines, delims, landed.detect_headers(lines, delims))
    assert sorted((r.path, r.line_no) for r in records.collect()) == [
        ("raw/t/b/a.csv", 1), ("raw/t/b/a.csv", 2), ("raw/t/b/h.csv", 2)]


def test_census_ignores_hidden_files(spark):
    import datetime as dt
    now = dt.datetime(2025, 1, 1)
    files = spark.createDataFrame(
        [("raw/a/1/_SUCCESS", 0, now), ("raw/a/1/p.csv.gz", 10, now), ("raw/a/1/q.TSV", 5, now),
         ("raw/b/1/x.json", 3, now), ("raw/b/1/y.csv", 4, now), ("raw/c/1/.keep", 0, now)],
        "path string, size_bytes bigint, modified_at timestamp")
    got = {r.folder: (r.format, r.n_files, r.n_bytes, r.n_hidden) for r in landed.census(files).collect()}
    assert got == {"raw/a/1": ("csv", 2, 15, 1), "raw/b/1": ("mixed", 2, 7, 0), "raw/c/1": ("empty", 0, 0, 1)}
