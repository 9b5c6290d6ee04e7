"""Plain-Python versions of the jobs, for checking on small inputs."""

from __future__ import annotations

import re
import collections
import datetime as dt

import pyarrow.parquet as pq


def tokens(text: str | None) -> list[str]:
    if text is None:
        return []
    if text == "":
        return [""]
    trimmed = text.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


def decode(b: bytes | None) -> str | None:
    """UTF-8 with one mark for every invalid byte."""
    return None if b is None else re.sub("[\udc80-\udcff]", "\ufffd", bytes(b).decode("utf-8", "surrogateescape"))


def message_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def word_totals(rows: list[dict]) -> dict[str, int]:
    c = collections.Counter()
    for r in rows:
        c.update(tokens(decode(r["value"])))
    return dict(c)


def dedup_word_totals(rows: list[dict]) -> dict[str, int]:
    seen = {}
    for r in rows:
        seen[(r["topic"], r["key"], r["value"], r["timestamp"])] = r
    return word_totals(list(seen.values()))


def hourly_totals(rows: list[dict]) -> dict[tuple, int]:
    c = collections.Counter()
    for r in rows:
        ts = r["timestamp"].astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        for w in tokens(decode(r["value"])):
            c[(ts, w)] += 1
    return dict(c)


def components(pairs: list[tuple[str, str]]) -> dict[str, tuple[str, int]]:
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, _ in pairs:
        parent.setdefault(u, u)
    by_link = collections.defaultdict(list)
    for u, link in pairs:
        if link:
            by_link[link].append(u)
    for users in by_link.values():
        for other in users[1:]:
            a, b = find(users[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for u in parent:
        groups[find(u)].append(u)
    out = {}
    for members in groups.values():
        least = min(members)
        for m in members:
            out[m] = (least, len(members))
    return out


def sessions(events: list[tuple[str, dt.datetime, str]], gap: dt.timedelta) -> set[tuple]:
    by_user = collections.defaultdict(set)
    for u, t, i in events:
        by_user[u].add((t, i))
    out = set()
    for u, evs in by_user.items():
        evs = sorted(evs)
        start, last, ids = None, None, set()
        for t, i in evs:
            if last is not None and t - last > gap:
                out.add((u, start, last, len(ids)))
                start, ids = None, set()
            if start is None:
                start = t
            last = t
            ids.add(i)
        out.add((u, start, last, len(ids)))
    return out
