"""Plain-Python versions of jobs, used as independent checks of the Spark jobs."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import re
from collections import defaultdict

import pandas as pd

DECIMAL = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*")
INTEGER = re.compile(r"[+-]?\d+")
SESSION_TS = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def real_date(text):
    try:
        return dt.date.fromisoformat(text) if text and re.fullmatch(r"\d{4}-\d{2}-\d{2}", text) else None
    except ValueError:
        return None


def number(text):
    if text is None or not DECIMAL.fullmatch(text):
        return None
    return float(text)


# ---------------------------------------------------------------- CSV


def parse_session_ts(text):
    if text is None:
        return None, True
    if not SESSION_TS.fullmatch(text):
        return None, False
    try:
        return dt.datetime.fromisoformat(text), True
    except ValueError:
        return None, False


def load_landed(data_dir: str, kinds=("user_session_channel", "session_timestamp")):
    """(loaded rows, {bad file: (kind, first bad line, bad lines)})."""
    landed = table(data_dir, "landed_csv").drop_duplicates(["file_path", "line_no"])
    rows, bad = [], {}
    for path, lines in landed.groupby("file_path"):
        kind = next((k for k in kinds if f"/{k}/" in path), None)
        if kind is None:
            continue
        out, bad_lines = [], []
        for line_no, line in sorted(zip(lines.line_no, lines.line)):
            if line_no == 1:
                continue
            fields = [f if f != "" else None for f in next(csv.reader([line]))]
            if kind == "user_session_channel":
                ok = len(fields) == 3 and (fields[0] is None or bool(INTEGER.fullmatch(fields[0])))
                if ok:
                    out.append((kind, path, line_no, None if fields[0] is None else int(fields[0]),
                                fields[1], fields[2], None))
            else:
                ts, ts_ok = parse_session_ts(fields[1]) if len(fields) == 2 else (None, False)
                ok = len(fields) == 2 and ts_ok
                if ok:
                    out.append((kind, path, line_no, None, fields[0], None, ts))
            if not ok:
                bad_lines.append(line_no)
        if bad_lines:
            bad[path] = (kind, min(bad_lines), len(bad_lines))
        else:
            rows.extend(out)
    return rows, bad


# ---------------------------------------------------------------- JSON


def payload_series(body):
    """(reason or None, series dict or None, message)."""
    try:
        doc = json.loads(body)
    except ValueError:
        return "not_json", None, None
    if not isinstance(doc, dict):
        return "not_json", None, None
    message = next((doc[m] for m in ("Note", "Error Message", "Information") if m in doc), None)
    series = doc.get("Time Series (Daily)")
    if not isinstance(series, dict):
        return "no_series", None, message
    return None, series, message


def field_texts(fields: dict):
    named = {}
    for key, value in fields.items():
        parts = key.split(" ")
        named[parts[1] if len(parts) > 1 else ""] = value
    return {f: named.get(f) for f in ("open", "high", "low", "close", "volume")}


def typed_bar(symbol, date_key, fields, payload_id):
    date = real_date(date_key)
    if date is None:
        return None
    t = field_texts(fields)
    vol = number(t["volume"])
    return (symbol, date, number(t["open"]), number(t["close"]), number(t["high"]), number(t["low"]),
            None if vol is None else int(math.trunc(vol)), payload_id)


def refresh(data_dir: str):
    p = table(data_dir, "series_payloads").drop_duplicates(["payload_id"])
    best = {}
    for row in p.itertuples():
        reason, series, _ = payload_series(row.body)
        if reason:
            continue
        sym = row.symbol.strip().upper()
        rank = (row.requested_at, row.payload_id)
        if sym not in best or rank > best[sym][0]:
            best[sym] = (rank, series, row.payload_id)
    out = []
    for sym, (_, series, pid) in best.items():
        for key, fields in series.items():
            bar = typed_bar(sym, key, fields, pid)
            if bar:
                out.append(bar)
    return out


# ---------------------------------------------------------------- wide bars


def wide_long(data_dir: str):
    w = table(data_dir, "wide_bars")
    measures = ["open", "high", "low", "close", "adj_close", "volume"]
    prefixes = sorted({c[: -len("_close")] for c in w.columns if c.endswith("_close") and not c.endswith("_adj_close")})
    prefixes = [p for p in prefixes if all(f"{p}_{m}" in w.columns for m in measures)]
    rows = []
    for r in w.to_dict("records"):
        d = real_date(r["bar_date"][:10]) if re.match(r"\d{4}-\d{2}-\d{2}", r["bar_date"]) else None
        if d is None:
            continue
        for p in prefixes:
            vals = [None if r[f"{p}_{m}"] is None or math.isnan(r[f"{p}_{m}"]) else r[f"{p}_{m}"] for m in measures]
            rows.append((r["fetch_id"], r["row_no"], d, p.upper().replace("_", "."), *vals))
    return rows


def wide_clean(data_dir: str):
    rows = wide_long(data_dir)
    has_adj = defaultdict(bool)
    for r in rows:
        if r[8] is not None:
            has_adj[(r[0], r[3])] = True
    best = {}
    for r in rows:
        adj = r[8] if has_adj[(r[0], r[3])] else r[7]
        if r[7] is None:
            continue
        key = (r[0], r[3], r[2])
        if key not in best or r[1] < best[key][1]:
            vol = None if r[9] is None else int(math.trunc(r[9]))
            best[key] = (r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], adj, vol)
    return list(best.values())


# ---------------------------------------------------------------- snapshot history


def history(data_dir: str, hard_deletes: bool):
    runs = table(data_dir, "summary_runs")
    versions = []  # dicts
    open_by_key = {}
    last_to = {}
    for run_id in sorted(runs.run_id.unique()):
        src = runs[runs.run_id == run_id]
        keys = src.sessionid.tolist()
        if any(k is None for k in keys) or len(set(keys)) != len(keys):
            continue
        run_ts = src.run_ts.iloc[0].to_pydatetime()
        present = set()
        for r in src.itertuples():
            ts = None if pd.isna(r.ts) else r.ts.to_pydatetime()
            key = r.sessionid
            present.add(key)
            cur = open_by_key.get(key)
            if cur is None:
                if key in last_to:
                    start = last_to[key] if ts is None else max(ts, last_to[key])
                else:
                    start = run_ts if ts is None else ts
            elif ts is not None and cur["ts"] is not None and ts > cur["ts"]:
                cur["valid_to"] = ts
                last_to[key] = ts
                start = ts
            else:
                continue
            userid = None if pd.isna(r.userid) else int(r.userid)
            v = {"userid": userid, "sessionid": key, "channel": r.channel, "ts": ts,
                 "valid_from": start, "valid_to": None, "closed_by_run": None}
            versions.append(v)
            open_by_key[key] = v
        if hard_deletes:
            for key, v in list(open_by_key.items()):
                if key not in present:
                    v["valid_to"] = run_ts
                    v["closed_by_run"] = int(run_id)
                    last_to[key] = run_ts
                    del open_by_key[key]
        else:
            open_by_key = {k: v for k, v in open_by_key.items()}
        open_by_key = {k: v for k, v in open_by_key.items() if v["valid_to"] is None}
    return versions
