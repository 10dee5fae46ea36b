"""A sequential, row-by-row replay of the profile feed, written for tests only.

It follows the merge rules literally (one car at a time, changes in order)
so that the distributed merge can be compared with it.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

SETTABLE = ["model", "date_of_production", "category", "color", "bodywork", "price", "transmission", "engine",
            "engine_volume"]
LABELS = {"transmission": {"automatic", "manual", "robot", "DSG"},
          "engine": {"petrol", "diesel", "hybrid", "electric"},
          "category": {"new", "used"},
          "bodywork": {"coupe", "wagon", "sedan", "suv", "hatchback", "convertible"}}


def parse_price(s):
    if s is None:
        return None, False
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None, True
    v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(v) > Decimal("9999999999.99"):
        return None, True
    return v, False


def parse_int(s):
    if s is None:
        return None, False
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None, True
    v = int(t)
    if not -2**31 <= v < 2**31:
        return None, True
    return v, False


def parse_date(s):
    if s is None:
        return None, False
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None, True
    try:
        return dt.date.fromisoformat(s), False
    except ValueError:
        return None, True


def conform(row):
    out = dict(row)
    bad = []
    for col, fn in (("price", parse_price), ("engine_volume", parse_int), ("date_of_production", parse_date)):
        v, failed = fn(row[col])
        out[col] = v
        if failed:
            bad.append(col)
    out["bad_columns"] = sorted(bad)
    return out


def reason(r):
    if r["op"] not in ("insert", "update", "delete"):
        return "op"
    if r["car_id"] is None:
        return "car_id"
    cols = list(r["set_columns"])
    if any(c not in SETTABLE for c in cols):
        return "set_columns"
    if r["bad_columns"]:
        return "conversion"
    for c in cols:
        v = r[c]
        if c in LABELS and v is not None and v not in LABELS[c]:
            return "rule"
        if c == "model" and v is not None and v.strip(" ") == "":
            return "rule"
        if c == "price" and (v is None or v < 0):
            return "rule"
        if c == "engine_volume" and v is not None and v <= 0:
            return "rule"
    if r["op"] == "insert" and "price" not in cols:
        return "rule"
    return None


def replay(profiles, feed, car_ids, now):
    """profiles, feed: lists of dicts. Returns {car_id: profile dict} after the merge."""
    current = {}
    for p in profiles:
        k = p["car_id"]
        if k not in current or p["updated_at"] > current[k]["updated_at"]:
            current[k] = dict(p)
    seen = set()
    changes = []
    for f in feed:
        if f["feed_id"] in seen:
            continue
        seen.add(f["feed_id"])
        c = conform(f)
        if reason(c) is None:
            changes.append(c)
    changes.sort(key=lambda r: (r["changed_at"], r["feed_id"]))
    for c in changes:
        k = c["car_id"]
        if c["op"] == "insert":
            if k in car_ids and k not in current:
                row = {x: None for x in SETTABLE}
                for x in c["set_columns"]:
                    row[x] = c[x]
                row.update(car_id=k, created_at=now, updated_at=now)
                current[k] = row
        elif c["op"] == "update":
            if k in current:
                for x in c["set_columns"]:
                    current[k][x] = c[x]
                current[k]["updated_at"] = now
        elif c["op"] == "delete":
            current.pop(k, None)
    return current


def replay_history(profiles, feed, car_ids):
    """Every state of every car: {(car_id, version): (valid_from, valid_to, values)}."""
    current, number, out = {}, {}, {}
    newest = {}
    for p in profiles:
        if p["car_id"] not in newest or p["updated_at"] > newest[p["car_id"]]["updated_at"]:
            newest[p["car_id"]] = p
    for k, p in newest.items():
        current[k], number[k] = [p[c] for c in SETTABLE], 0
        out[k, 0] = (None, None, current[k])
    changes = [conform(f) for f in {f["feed_id"]: f for f in feed}.values()]
    for c in sorted((c for c in changes if reason(c) is None), key=lambda r: (r["changed_at"], r["feed_id"])):
        k, at = c["car_id"], c["changed_at"]
        if (k in current) == (c["op"] == "insert") or (c["op"] == "insert" and k not in car_ids):
            continue
        last = (k, number.get(k, 0))
        if last in out and out[last][1] is None:
            out[last] = (out[last][0], at, out[last][2])
        if c["op"] == "delete":
            del current[k]
            continue
        before = current.get(k, [None] * len(SETTABLE))
        current[k] = [c[x] if x in c["set_columns"] else v for x, v in zip(SETTABLE, before)]
        number[k] = number.get(k, 0) + 1
        out[k, number[k]] = (at, None, current[k])
    return out
