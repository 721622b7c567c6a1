"""A plain-Python statement of how landed CSV lines are classified, for tests."""

from __future__ import annotations

import datetime as dt
import re

import duckdb

DECLARED = {
    "customers": ["str", "str", "str", "str", "date"],
    "products": ["str", "str", "str", "double", "int"],
    "orders": ["str", "str", "ts", "str"],
    "order_items": ["str", "str", "int", "double", "double"],
    "inventory_updates": ["str", "str", "ts", "int"],
}
PATH = re.compile(r"(?:^|/)(\d{4}-\d{2}-\d{2})/([^/]+)/[^/]+$")


def split_csv(line: str):
    """Fields of one line, or None when the line is not valid single-line CSV."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                buf.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            value = "".join(buf)
        else:
            k = i
            while k < n and line[k] not in ',"':
                k += 1
            if k < n and line[k] == '"':
                return None
            value, i = line[i:k], k
        out.append(value)
        if i == n:
            return out
        if line[i] != ",":
            return None
        i += 1


def convert(value: str, kind: str):
    """(ok, converted) for a non-empty field."""
    try:
        if kind == "str":
            return True, value
        if kind == "int":
            if not re.fullmatch(r"[+-]?\d+", value):
                return False, None
            v = int(value)
            return (-(2**31) <= v < 2**31), v
        if kind == "double":
            if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", value):
                return False, None
            return True, float(value)
        if kind == "date":
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
                return False, None
            return True, dt.date.fromisoformat(value)
        if kind == "ts":
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", value):
                return False, None
            return True, dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False, None
    raise ValueError(kind)


def classify(tables_dir: str):
    """Yield (path, line_no, text, ingest_date, feed, good, values, type_errors, shaped)."""
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT path, line_no, text FROM read_parquet('{tables_dir}/feed_files.parquet')"
    ).fetchall()
    for path, line_no, text in rows:
        m = PATH.search(path)
        if not m or m.group(2) not in DECLARED:
            continue
        date, feed = dt.date.fromisoformat(m.group(1)), m.group(2)
        line = text[:-1] if text.endswith("\r") else text
        if line_no == 1 or line == "":
            continue
        kinds = DECLARED[feed]
        fields = split_csv(line)
        shaped = fields is not None and len(fields) == len(kinds)
        values, errors = None, None
        if shaped:
            values, errors = [], 0
            for f, kind in zip(fields, kinds):
                if f == "":
                    values.append(None)
                    continue
                ok, v = convert(f, kind)
                values.append(v if ok else None)
                errors += 0 if ok else 1
        good = shaped and errors == 0
        yield path, line_no, text, date, feed, good, values, errors, shaped
