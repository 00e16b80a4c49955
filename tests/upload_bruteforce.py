"""A plain-Python reading of the upload files, written independently of the
Spark parser: a character-by-character CSV split and dictionaries per batch.
Used only to check the Spark results on small tables."""

from __future__ import annotations

import collections
import re

import pyarrow.parquet as pq

REQUIRED = {"orders": ("order_id", "customer_id"), "barcodes": ("barcode", "order_id")}
NAME = re.compile(r"^(orders|barcodes)_(.+)\.csv$")


def split_csv(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    i = 0
    while i < len(line):
        c = line[i]
        if quoted:
            if c == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif c == '"':
                quoted = False
            else:
                cur.append(c)
        elif c == ",":
            fields.append("".join(cur))
            cur = []
        elif c == '"':
            quoted = True
        else:
            cur.append(c)
        i += 1
    fields.append("".join(cur))
    return [f.strip(" ") for f in fields]


def to_int(text):
    if text is None or text == "":
        return None, False
    if re.fullmatch(r"[+-]?[0-9]+", text):
        value = int(text)
        if -(2 ** 63) <= value < 2 ** 63:
            return value, False
    return None, True


def read_files(path: str) -> dict[str, dict]:
    table = pq.read_table(path).to_pylist()
    files: dict[str, dict[int, str]] = collections.defaultdict(dict)
    for row in table:
        files[row["file_name"]][row["line_no"]] = row["line"]
    out = {}
    for name, lines in files.items():
        m = NAME.match(name)
        kind, batch = (m.group(1), m.group(2)) if m else ("", "")
        text = {n: (t[:-1] if t.endswith("\r") else t) for n, t in lines.items()}
        header = split_csv(text[1]) if 1 in text else []
        data = [(n, t) for n, t in sorted(text.items()) if n > 1 and t != ""]
        required = REQUIRED.get(kind, ())
        rows, reason, bad_line = [], None, None
        if any(col not in header for col in required):
            reason = "missing_column"
        for n, t in data:
            fields = split_csv(t)
            values = {}
            for col in ("order_id", "customer_id", "barcode"):
                if col not in required:
                    values[col] = None
                    continue
                pos = header.index(col) if col in header else len(fields)
                raw = fields[pos] if pos < len(fields) else None
                value, bad = to_int(raw)
                if bad and bad_line is None:
                    bad_line = n
                values[col] = value
            rows.append((n, values))
        if reason is None and bad_line is not None:
            reason = "bad_value"
        if reason is None and not data:
            reason = "empty"
        out[name] = {"kind": kind, "batch": batch, "rows": rows, "reason": reason,
                     "bad_line": bad_line if reason == "bad_value" else None, "data_rows": len(data)}
    return out


def good_batches(files: dict) -> dict[str, tuple[list, list]]:
    batches = collections.defaultdict(dict)
    for name, f in files.items():
        batches[f["batch"]][f["kind"]] = f
    good = {}
    for batch, kinds in batches.items():
        if set(kinds) == {"orders", "barcodes"} and all(k["reason"] is None for k in kinds.values()):
            good[batch] = (kinds["orders"]["rows"], kinds["barcodes"]["rows"])
    return good


def batch_lists(files: dict) -> collections.Counter:
    out = collections.Counter()
    for batch, (orders, barcodes) in good_batches(files).items():
        lists = collections.defaultdict(list)
        for _, o in orders:
            if o["order_id"] is None:
                continue
            for _, b in barcodes:
                if b["order_id"] == o["order_id"] and b["barcode"] is not None:
                    lists[(o["customer_id"], o["order_id"])].append(b["barcode"])
        for (cust, order), values in lists.items():
            out[(batch, cust, order, "[" + ", ".join(map(str, sorted(values))) + "]")] += 1
    return out


def batch_top(files: dict, n: int = 5) -> collections.Counter:
    out = collections.Counter()
    for batch, (orders, barcodes) in good_batches(files).items():
        counts = collections.Counter()
        for _, o in orders:
            for _, b in barcodes:
                if o["order_id"] is not None and b["order_id"] == o["order_id"] and b["barcode"] is not None:
                    counts[o["customer_id"]] += 1
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or 0))[:n]
        for rank, (cust, total) in enumerate(ranked, 1):
            out[(batch, rank, cust, total)] += 1
    return out


def batch_unused(files: dict) -> collections.Counter:
    return collections.Counter(
        (batch, sum(1 for _, b in barcodes if b["order_id"] is None))
        for batch, (_, barcodes) in good_batches(files).items())


def batch_duplicates(files: dict) -> collections.Counter:
    out = collections.Counter()
    for batch, (_, barcodes) in good_batches(files).items():
        seen = collections.Counter(b["barcode"] for _, b in barcodes)
        for line_no, b in barcodes:
            if seen[b["barcode"]] > 1:
                out[(batch, line_no, b["barcode"], b["order_id"])] += 1
    return out


def typed_or_rejected(path: str) -> collections.Counter:
    """Every data line as (file, line, kind, order, customer, barcode, text if unreadable)."""
    files: dict[str, dict[int, str]] = collections.defaultdict(dict)
    for row in pq.read_table(path).to_pylist():
        files[row["file_name"]][row["line_no"]] = row["line"].removesuffix("\r")
    out = collections.Counter()
    for name, lines in files.items():
        kind = name.split("_")[0]
        header = split_csv(lines.get(1, ""))
        for number, text in lines.items():
            if number == 1 or not text:
                continue
            fields, values, bad = split_csv(text), dict.fromkeys(("order_id", "customer_id", "barcode")), text.count('"') % 2 == 1
            for column in REQUIRED[kind]:
                at = header.index(column) if column in header else len(fields)
                values[column], wrong = to_int(fields[at]) if at < len(fields) else (None, True)
                bad = bad or wrong
            row = (None, None, None, text) if bad else (*values.values(), None)
            out[(name, number, kind, *row)] += 1
    return out
