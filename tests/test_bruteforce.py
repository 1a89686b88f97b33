"""Jobs without a SQL statement, checked against direct Python versions of their definitions."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pointscope.plans import csv_jobs, linkage_jobs
from pointscope.sources.csv import parse_csv_lines, with_quarantine_reason

# ---- CSV: a character-by-character reading of the line format -------------------------

DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def split_fields(line):
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def clean(f):
    f = f.strip(" ")
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1]
    return f


def to_double(f):
    if f is None:
        return None
    f = clean(f)
    if f == "NaN":
        return math.nan
    if f in ("Inf", "+Inf", "Infinity", "+Infinity"):
        return math.inf
    if f in ("-Inf", "-Infinity"):
        return -math.inf
    return float(f) if DECIMAL.fullmatch(f) else None


def reason(line):
    if line == "":
        return "blank"
    fields = split_fields(line)
    if len(fields) != 2:
        return "field_count"
    if clean(fields[0]) == "" or clean(fields[1]) == "":
        return "empty_field"
    v = [to_double(f) for f in fields]
    if v[0] is None or v[1] is None:
        return "not_numeric"
    if not (math.isfinite(v[0]) and math.isfinite(v[1])):
        return "not_finite"
    return None


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


# Made-up lines covering the odd forms a landed file can hold.
ODD_LINES = [
    "1,2", ",3", "4,", "", "5", "6,7,8", "abc,9", '"1.5","2.5"', "  1.5 , 2.5 ", '  "1.5" , "2.5" ',
    "NaN,Inf", "+Inf,-Inf", "Infinity,+Infinity", "nan,inf", "1.5f,0x1p3", "1.5e3,2E-2", ".5,3.",
    "−1,2", "１,2", "1;5,2", '"a,b",3', "-,n/a", "NULL,1", '"",1', "1,  ", "x,y", "0,0",
    "\t1.5,2", "1,2\r", '" 1.5 ",2', '"2.5,1', '1.5,"2.5', '1,"2"3', '"1""2",3', '1,2,"',
    ",".join(['"12.5"'] * 4000), ",".join(["1"] * 21000), '"' + "1," * 20000 + '",2', '"' * 30001 + ",1",
]


def test_csv_parse_matches_line_by_line_reading(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "point_lines.parquet")).select("line").distinct()
    made = spark.createDataFrame([(line,) for line in ODD_LINES], "line string")
    lines = table.unionByName(made).distinct()
    parsed = parse_csv_lines(lines, keep=["line"]).collect()
    assert len(parsed) == lines.where(F.col("line") != "").count()
    for row in parsed:
        fields = split_fields(row.line)
        assert same(row._c0, to_double(fields[0])), row
        assert same(row._c1, to_double(fields[1]) if len(fields) > 1 else None), row
    for row in with_quarantine_reason(lines).collect():
        assert row.reason == reason(row.line), row


def test_csv_ingest_is_idempotent_and_matches_parse(spark, sf001, scratch):
    a = csv_jobs.csv_ingest_to_table(spark, sf001, out_path=scratch)
    n = a.count()
    again = csv_jobs.csv_ingest_to_table(spark, sf001, out_path=scratch)
    assert again.count() == n
    assert again.groupBy("file_name", "line_no").count().where("count > 1").count() == 0
    lines = spark.read.parquet(os.path.join(sf001, "point_lines.parquet"))
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    expected = lines.join(first, ["file_name", "received_at"]).where(F.col("line") != "").count()
    assert n == expected


# ---- Single linkage: the merge loop as defined, on a distance matrix ------------------


def _brute_merges(ids, xy):
    m = len(ids)
    d = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1)
    group = list(range(m))
    merges = []
    for _ in range(m - 1):
        same_group = np.equal.outer(group, group)
        masked = np.where(same_group, np.inf, d)
        best = masked.min()
        cand = [(ids[i], ids[j], i, j) for i, j in zip(*np.where(masked == best)) if ids[i] < ids[j]]
        _, _, i, j = min(cand)
        gi, gj = group[i], group[j]
        lo_i = min(ids[k] for k in range(m) if group[k] == gi)
        lo_j = min(ids[k] for k in range(m) if group[k] == gj)
        group = [gi if g == gj else g for g in group]
        size = sum(1 for g in group if g == gi)
        merges.append((min(lo_i, lo_j), max(lo_i, lo_j), best, size, list(group)))
    return merges


def test_linkage_matches_the_merge_loop(spark, sf0001):
    pts = spark.read.parquet(os.path.join(sf0001, "points.parquet")).toPandas()
    ok = np.isfinite(pts["x"]) & np.isfinite(pts["y"])
    r = pts[ok].drop_duplicates("point_id")
    for c in ("x", "y"):
        lo, hi = r[c].min(), r[c].max()
        r[c + "_s"] = 0.0 if hi == lo else (r[c] - lo) / (hi - lo)
    cent = r[r["source_id"].notna()].groupby("source_id")[["x_s", "y_s"]].mean().sort_index()
    ids = [int(i) for i in cent.index]
    merges = _brute_merges(ids, cent.to_numpy())

    seq = linkage_jobs.linkage_merge_sequence(spark, sf0001).orderBy("step").collect()
    assert [(r.low, r.high, r.size) for r in seq] == [(lo, hi, sz) for lo, hi, _, sz, _ in merges]
    assert all(math.isclose(r.d2, m[2], rel_tol=1e-9, abs_tol=1e-15) for r, m in zip(seq, merges))

    groups = {r.source_id: r.group_id for r in linkage_jobs.single_link_groups(spark, sf0001).collect()}
    state = merges[len(ids) - 5 - 1][4]
    roots = sorted({g for g in state}, key=lambda g: min(ids[k] for k in range(len(ids)) if state[k] == g))
    want = {ids[k]: roots.index(state[k]) for k in range(len(ids))}
    assert groups == want

    nested = pd.DataFrame([r.asDict() for r in linkage_jobs.linkage_nested_groups(spark, sf0001).collect()])
    for n in range(2, 11):
        a = nested[nested.n == n].set_index("source_id").group_id
        b = nested[nested.n == n - 1].set_index("source_id").group_id
        assert (a.groupby(a).apply(lambda s: b[s.index].nunique()) == 1).all()
        assert a.nunique() == min(n, len(ids))
