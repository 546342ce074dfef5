"""Plain-Python answers for the job-specification reports, row by row.

Used only by tests, on small tables, to check the Spark versions.
"""

from __future__ import annotations

import html
import json
import re
from collections import defaultdict

from etlforge.functions.aggregates import AGGREGATE_NAMES
from etlforge.plans.job import STEP_TYPES

KINDS = ("s3", "s3_compatible", "postgresql")
REF = re.compile(r"^\$\{[A-Za-z0-9_]+\}$")
CHAR_REF = re.compile(r"&(#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);")


def load(text):
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        return None


def steps_of(doc):
    if isinstance(doc, dict) and isinstance(doc.get("transforms"), list):
        return doc["transforms"]
    return None


def stype(step):
    if isinstance(step, dict) and isinstance(step.get("type"), str):
        return step["type"]
    return None


def _s(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def dataset(ep, exact=False):
    if not isinstance(ep, dict) or not isinstance(ep.get("type"), str):
        return None
    t = ep["type"] if exact else ep["type"].strip().lower()
    if t not in KINDS:
        return None
    if t == "postgresql":
        parts = [_s(ep.get(k)) for k in ("host", "port", "database", "table")]
        if None in parts:
            return None
        return f"postgresql://{parts[0]}:{parts[1]}/{parts[2]}/{parts[3]}"
    b, p = _s(ep.get("bucket")), _s(ep.get("path"))
    if b is None or p is None:
        return None
    return f"{t}://{b}/{p.rstrip('/')}"


def endpoints(doc):
    out = []
    if not isinstance(doc, dict):
        return out
    out.append(("source", "source", doc.get("source")))
    out.append(("target", "target", doc.get("target")))
    for i, s in enumerate(steps_of(doc) or []):
        if stype(s) == "join":
            out.append(("join", f"transforms[{i}]", s.get("right_source")))
    return [e for e in out if e[2] is not None]


def inventory(rows):
    n, specs = defaultdict(int), defaultdict(set)
    for sid, text in rows:
        for s in steps_of(load(text)) or []:
            n[stype(s)] += 1
            specs[stype(s)].add(sid)
    return {(k, n[k], len(specs[k])) for k in n}


def secrets(rows):
    out = set()
    for sid, text in rows:
        for _, loc, ep in endpoints(load(text)):
            if isinstance(ep, dict):
                for f in ("access_key", "secret_key", "password"):
                    v = ep.get(f)
                    if isinstance(v, str) and v and not REF.match(v):
                        out.add((sid, loc, f))
    return out


def escaped(rows):
    out = set()
    for sid, text in rows:
        for i, s in enumerate(steps_of(load(text)) or []):
            if isinstance(s, dict):
                for f in ("condition", "expression"):
                    v = s.get(f)
                    if isinstance(v, str) and CHAR_REF.search(v):
                        out.add((sid, i, f, html.unescape(v)))
    return out


def catalogue(rows):
    rd, wr = defaultdict(set), defaultdict(set)
    for sid, text in rows:
        for role, _, ep in endpoints(load(text)):
            d = dataset(ep)
            if d:
                (wr if role == "target" else rd)[d].add(sid)
    return {(d, len(rd[d]), len(wr[d])) for d in set(rd) | set(wr)}


def _overlap(a, b):
    da, db = dataset(a), dataset(b)
    if da is None or db is None:
        return False
    if da == db:
        return True
    ta, tb = a["type"].strip().lower(), b["type"].strip().lower()
    if ta != tb or ta == "postgresql" or _s(a.get("bucket")) != _s(b.get("bucket")):
        return False
    pa, pb = _s(a.get("path")).rstrip("/"), _s(b.get("path")).rstrip("/")
    return pa == "" or pb == "" or (pa + "/").startswith(pb + "/") or (pb + "/").startswith(pa + "/")


def self_overwrite(rows):
    out = set()
    for sid, text in rows:
        doc = load(text)
        if not isinstance(doc, dict) or not isinstance(doc.get("target"), dict):
            continue
        t = doc["target"]
        if _overlap(t, doc.get("source")):
            out.add((sid, "source"))
        for s in steps_of(doc) or []:
            if stype(s) == "join" and _overlap(t, s.get("right_source")):
                out.add((sid, "join"))
    return out


def _valid_ep(ep):
    return isinstance(ep, dict) and ep.get("type") in KINDS


def validate(rows):
    out = {}
    for sid, text in rows:
        doc = load(text)
        err = None
        steps = steps_of(doc) or []
        if not isinstance(doc, dict):
            err = "not_json_object"
        elif not _valid_ep(doc.get("source")):
            err = "bad_source"
        elif not _valid_ep(doc.get("target")):
            err = "bad_target"
        elif "transforms" in doc and not isinstance(doc["transforms"], list):
            err = "bad_transforms"
        elif not all(stype(s) in STEP_TYPES for s in steps):
            err = "unknown_step_type"
        elif not all(stype(s) != "join" or (
                _valid_ep(s.get("right_source")) and isinstance(s.get("left_columns"), list)
                and isinstance(s.get("right_columns"), list) and s["left_columns"]
                and len(s["left_columns"]) == len(s["right_columns"])) for s in steps):
            err = "bad_join"
        elif not all(stype(s) != "groupby_agg" or (
                isinstance(s.get("aggregations"), dict) and s["aggregations"]
                and all(isinstance(f, str) and f in AGGREGATE_NAMES
                        for f in s["aggregations"].values())) for s in steps):
            err = "bad_aggregation"
        else:
            t = dataset(doc["target"], exact=True)
            ins = [dataset(doc["source"], exact=True)] + [
                dataset(s.get("right_source"), exact=True) for s in steps if stype(s) == "join"]
            if t is not None and t in ins:
                err = "target_is_input"
        out[sid] = (err is None, err)
    return {(k, v[0], v[1]) for k, v in out.items()}


def edges(rows):
    out = set()
    for sid, text in rows:
        eps = endpoints(load(text))
        tgt = [dataset(e) for r, _, e in eps if r == "target"]
        if not tgt or tgt[0] is None:
            continue
        for r, _, e in eps:
            if r != "target" and dataset(e):
                out.add((dataset(e), tgt[0]))
    return out


def closure(rows):
    adj = defaultdict(set)
    for a, b in edges(rows):
        adj[a].add(b)
    out = set()
    for start in list(adj):
        dist, frontier, d = {}, {start}, 0
        while frontier:
            d += 1
            nxt = set()
            for x in frontier:
                for y in adj.get(x, ()):
                    if y not in dist:
                        dist[y] = d
                        nxt.add(y)
            frontier = nxt
        for y, h in dist.items():
            out.add((y, start, h))
    return out


def run_order(rows):
    depths = {n: d for n, d, _ in depth(rows)}
    per_spec = {}
    for sid, text in rows:
        eps = endpoints(load(text))
        tgt = [dataset(e) for r, _, e in eps if r == "target"]
        if not tgt or tgt[0] is None:
            continue
        ins = [dataset(e) for r, _, e in eps if r != "target" and dataset(e)]
        if ins:
            ds = [depths[i] for i in ins]
            per_spec[sid] = (tgt[0], None if any(d is None for d in ds) else 1 + max(ds))
    return {(sid, t, w) for sid, (t, w) in per_spec.items()}


def depth(rows):
    es = edges(rows)
    nodes = {a for a, _ in es} | {b for _, b in es}
    parents = defaultdict(set)
    for a, b in es:
        parents[b].add(a)
    memo = {}

    def dep(n, stack):
        if n in memo:
            return memo[n]
        if n in stack:
            return None
        if not parents[n]:
            memo[n] = 0
            return 0
        ds = [dep(p, stack | {n}) for p in parents[n]]
        memo[n] = None if any(x is None for x in ds) else 1 + max(ds)
        return memo[n]

    writers = defaultdict(set)
    for sid, text in rows:
        for r, _, e in endpoints(load(text)):
            if r == "target" and dataset(e):
                writers[dataset(e)].add(sid)
    return {(n, dep(n, frozenset()), len(writers[n])) for n in nodes}
