"""Jobs without a SQL statement, checked against plain Python over small tables."""

from __future__ import annotations

import csv
import io
import math
import os
import unicodedata

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from offertally.plans import csv_jobs, feed_quality, running
from offertally.schema import FIELD_NAMES, HEADER_OF

TABLE_SETS = ["sf0001", "odd_dir"]


def _table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _listings_with_nulls(folder: str) -> pd.DataFrame:
    """Listings with explicit null flags for price and area (pandas reads null as NaN)."""
    table = pq.read_table(os.path.join(folder, "listings.parquet"))
    df = table.to_pandas()
    df["_price_null"] = table.column("price").is_null().to_numpy(zero_copy_only=False)
    df["_area_null"] = table.column("living_area").is_null().to_numpy(zero_copy_only=False)
    return df


def _csv_records(lines: pd.DataFrame) -> dict[str, list[list[str]]]:
    """Each file's records, parsed by the standard library."""
    out = {}
    for name, part in lines.sort_values(["file_name", "line_no"]).groupby("file_name"):
        text = "\n".join(t[:-1] if t.endswith("\r") else t for t in part["text"])
        out[name] = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    return out


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_csv_scan_by_header(spark, request, tables):
    folder = request.getfixturevalue(tables)
    want = {}
    for name, recs in _csv_records(_table(folder, "offer_csv_lines")).items():
        header = [h.lower() for h in recs[0]]
        pos = {f: header.index(HEADER_OF[f].lower()) for f in FIELD_NAMES
               if HEADER_OF[f].lower() in header}
        for no, rec in enumerate(recs[1:], start=1):
            if len(rec) == len(header):
                want[(name, no)] = tuple(rec[pos[f]] if f in pos else None for f in FIELD_NAMES)
    got = {(r["file_name"], r["record_no"]): tuple(r[f] for f in FIELD_NAMES)
           for r in csv_jobs.csv_scan_by_header(spark, folder).collect()}
    assert got == want


def _f32_stats(listings: pd.DataFrame) -> dict:
    """The stream job in 32-bit float arithmetic, row by row in seq order."""
    df = listings.sort_values("seq", kind="stable").reset_index(drop=True)
    t = df["received_at"].dt.as_unit("us").astype("int64").to_numpy()
    seq = df["seq"].to_numpy()
    wm = np.full(len(df), np.iinfo(np.int64).min)
    best, i = np.iinfo(np.int64).min, 0
    while i < len(df):
        j = i
        while j < len(df) and seq[j] == seq[i]:
            j += 1
        wm[i:j] = best
        best = max(best, t[i:j].max())
        i = j
    ws = (t // 30_000_000) * 30_000_000
    late = ws + 30_000_000 <= wm
    price, area = df["price"].to_numpy(np.float32), df["living_area"].to_numpy(np.float32)
    with np.errstate(invalid="ignore"):
        ok = (~np.isnan(area) & (area >= 20)) | (~np.isnan(price) & (price >= 50000))
    kept = ~df["_price_null"].to_numpy() & ~df["_area_null"].to_numpy() & ok & ~late
    windows = {}
    for k in np.flatnonzero(kept):
        key = (df["district"][k], df["type"][k])
        w = windows.setdefault((key, int(ws[k])), [np.float32(0)] * 3 + [0])
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.float32(price[k] / area[k])
        w[0], w[1], w[2] = (np.float32(w[0] + price[k]), np.float32(w[1] + area[k]),
                            np.float32(w[2] + ratio))
        w[3] += 1
    totals, out = {}, {}
    for (key, start) in sorted(windows, key=lambda kw: kw[1]):
        w = windows[(key, start)]
        tot = totals.setdefault(key, [np.float32(0)] * 3 + [0])
        for m in range(3):
            tot[m] = np.float32(tot[m] + w[m])
        tot[3] += w[3]
        with np.errstate(divide="ignore", invalid="ignore"):
            out[(start, *key)] = tuple(float(np.float32(tot[m] / np.float32(tot[3])))
                                       for m in range(3)) + (tot[3],)
    return out


def _same_float(a, b) -> bool:
    return (math.isnan(a) and math.isnan(b)) or a == b


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_single_precision_stats(spark, request, tables):
    folder = request.getfixturevalue(tables)
    want = _f32_stats(_listings_with_nulls(folder))
    got = {}
    for r in running.offer_stats_single_precision(spark, folder).collect():
        start = int(r["window_start"].timestamp() * 1_000_000)
        got[(start, r["district"], r["type"])] = (r["avg_price"], r["avg_living_area"],
                                                  r["avg_price_per_sqm"], r["offer_count"])
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[3] == w[3] and all(_same_float(x, y) for x, y in zip(g[:3], w[:3])), (k, g, w)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_listings_dedup(spark, request, tables):
    folder = request.getfixturevalue(tables)
    raw = _table(folder, "listings")
    got = feed_quality.listings_dedup(spark, folder)
    assert got.count() == raw["seq"].nunique()
    assert sorted(r["seq"] for r in got.select("seq").collect()) == sorted(raw["seq"].unique())


def _offer_identity(row) -> tuple:
    out = []
    for f in FIELD_NAMES:
        v = row[f]
        if v is None or (isinstance(v, float) and math.isnan(v)):
            out.append(("nan",) if isinstance(v, float) else None)
        elif isinstance(v, float):
            out.append((v, math.copysign(1.0, v)))
        else:
            out.append(v)
    return tuple(out)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_duplicate_offer_groups(spark, request, tables):
    folder = request.getfixturevalue(tables)
    raw = _table(folder, "listings")
    raw = raw.astype(object).where(raw.notna(), None)
    for f in FIELD_NAMES:
        col = _table(folder, "listings")[f]
        if col.dtype.kind == "f":
            raw[f] = [None if pd.isna(v) and not (isinstance(v, float) and math.isnan(v)) else v
                      for v in col.astype(object)]
    groups = {}
    for _, row in raw.iterrows():
        g = groups.setdefault(_offer_identity(row), {"seqs": set(), "rows": 0,
                                                     "key": (row["district"], row["type"])})
        g["seqs"].add(row["seq"])
        g["rows"] += 1
    want = sorted((min(g["seqs"]), max(g["seqs"]), len(g["seqs"]), g["rows"], *g["key"])
                  for g in groups.values() if len(g["seqs"]) >= 2)
    got = sorted(tuple(r) for r in feed_quality.duplicate_offer_groups(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_key_variant_report(spark, request, tables):
    folder = request.getfixturevalue(tables)
    raw = _table(folder, "listings")
    want = []
    for column in ("district", "type"):
        values = raw[column].dropna()
        counts = values.value_counts()
        norms = {}
        for v in counts.index:
            norms.setdefault(unicodedata.normalize("NFC", v).strip().casefold(), []).append(v)
        for norm, vs in norms.items():
            if len(vs) >= 2:
                want.append((column, norm, len(vs), int(sum(counts[v] for v in vs)),
                             sorted(vs)))
    got = [(r["column_name"], r["norm_value"], r["variants"], r["rows"], list(r["raw_values"]))
           for r in feed_quality.key_variant_report(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def _stats_of(typed, keys=("district", "type")):
    from offertally.operators.aggregates import offer_stats
    return offer_stats(typed, list(keys))


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_csv_file_stream_equals_batch_ingest(spark, request, tables):
    from compare import assert_same, rows_of
    from offertally.plans import stream_jobs
    folder = request.getfixturevalue(tables)
    got = stream_jobs.offer_csv_file_stream(spark, folder)
    want = _stats_of(csv_jobs.offer_csv_ingest(spark, folder))
    assert_same(rows_of(got), rows_of(want, got.columns), 2)


@pytest.mark.parametrize("tables", TABLE_SETS)
def test_csv_job_replays_accepted_files_in_order(spark, request, tables):
    from pyspark.sql import functions as F

    from compare import assert_same, rows_of
    from offertally.operators.aggregates import cumulative_stats, partial_sums
    from offertally.plans import stream_jobs
    folder = request.getfixturevalue(tables)
    accepted = csv_jobs.offer_csv_strict_check(spark, folder).where("accepted").select("file_name")
    typed = csv_jobs.offer_csv_ingest(spark, folder).join(accepted, "file_name", "left_semi")
    order = csv_jobs.replay_index(typed.select("file_name", "record_no"))
    feed = typed.join(order, ["file_name", "record_no"]).withColumn(
        "arrival", F.timestamp_micros(F.col("seq") * 1000))
    want = cumulative_stats(partial_sums(feed, ["district", "type"], time_col="arrival"))
    got = stream_jobs.offer_stats_from_csv_job(spark, folder)
    assert_same(rows_of(got), rows_of(want, got.columns), 3)
