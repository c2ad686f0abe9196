"""Plain-Python versions of jobs, used as independent checks on small tables."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import unicodedata
import xml.etree.ElementTree as ET

import pandas as pd


def load(tables_dir: str, name: str) -> list[dict]:
    df = pd.read_parquet(f"{tables_dir}/{name}.parquet")
    return df.astype(object).where(df.notna(), None).to_dict("records")


def rev(row, key):
    r = row.get("revision")
    return None if r is None else r.get(key)


def newest(rows):
    """Row with the largest revision id (None lowest), then smaller text (None last)."""

    def key(r):
        rid = rev(r, "id")
        text = rev(r, "text")
        return (rid is None, -(rid or 0), text is None, text or "")

    return min(rows, key=key)


def clean_name(raw: str) -> str:
    t = raw.strip(" \t\n\r\f\v").replace("_", " ")
    return t[:1].upper() + t[1:]


def scan_pairs(text: str):
    """(start, inner) for each ``[[inner]]`` the way a left-to-right scan finds them."""
    i = 0
    while True:
        i = text.find("[[", i)
        if i < 0:
            return
        j = text.find("]]", i + 2)
        if j < 0:
            return
        yield i, j, text[i + 2 : j]
        i = i + 1


def category_names(text: str) -> list[str]:
    out = []
    pos = 0
    for i, j, inner in scan_pairs(text):
        if i < pos:
            continue
        m = re.match(r"[ \t\n\r\f\v]*category[ \t\n\r\f\v]*:", inner, re.I)
        if not m:
            continue
        name = clean_name(inner[m.end():].split("|", 1)[0])
        pos = j + 2
        if name:
            out.append("Category:" + name)
    return out


def link_targets(text: str) -> list[str]:
    out = []
    pos = 0
    for i, j, inner in scan_pairs(text):
        if i < pos:
            continue
        pos = j + 2
        target = clean_name(re.split(r"[|#]", inner, maxsplit=1)[0])
        if not target or target.startswith(":") or target.lower().startswith("category:"):
            continue
        out.append(target)
    return out


def redirect_of(text):
    if text is None:
        return None
    m = re.match(r"[ \t\n\r\f\v]*#redirect[ \t\n\r\f\v]*\[\[", text, re.I)
    if not m:
        return None
    rest = text[m.end():]
    cut = len(rest)
    for stop in ("]]", "|", "#"):
        k = rest.find(stop)
        if k >= 0:
            cut = min(cut, k)
    return clean_name(rest[:cut])


def py_list(items) -> str:
    return "None" if items is None else str(list(items))


def base36_sha1(text: str) -> str:
    n = int.from_bytes(hashlib.sha1(text.encode("utf-8")).digest(), "big")
    digits = "0123456789abcdefghijklmnopqrstuvwxyz"
    s = ""
    while n:
        n, r = divmod(n, 36)
        s = digits[r] + s
    return s.rjust(31, "0")


def fold(title: str) -> str:
    t = re.sub(" +", " ", title.strip().replace("_", " "))
    return unicodedata.normalize("NFC", t).lower()


def parse_fragment(xml: str):
    """Parsed <page> element, or None when the fragment is not one well-formed page."""
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None
    return root if root.tag == "page" else None


def whole(text):
    if text is None:
        return None
    t = text.strip()
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def valid_views(tables_dir: str) -> list[dict]:
    """Each delivery's latest row, without those that cannot count."""
    latest = {}
    for r in load(tables_dir, "pageviews"):
        if r["article"] is None or r["views"] is None or r["views"] < 0:
            continue
        key = tuple(r[c] for c in ("collector", "hour", "project", "article", "access", "agent"))
        if key not in latest or (r["loaded_at"], r["views"]) > (latest[key]["loaded_at"], latest[key]["views"]):
            latest[key] = r
    return list(latest.values())


def title_views(tables_dir: str, project: str, first_day: str = "", last_day: str = "9999") -> collections.Counter:
    """Views per title in one project and day range."""
    out = collections.Counter()
    for r in valid_views(tables_dir):
        if r["project"] == project and first_day <= str(r["hour"])[:10] <= last_day:
            out[r["article"].replace("_", " ")] += int(r["views"])
    return out


def pagerank(nodes, edges, d=0.85, iters=500):
    nodes = sorted(nodes)
    n = len(nodes)
    out = {}
    for s, t in edges:
        out.setdefault(s, []).append(t)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        dang = sum(r[v] for v in nodes if v not in out)
        nxt = {v: (1 - d) / n + d * dang / n for v in nodes}
        for s, ts in out.items():
            share = d * r[s] / len(ts)
            for t in ts:
                nxt[t] += share
        delta = max(abs(nxt[v] - r[v]) / nxt[v] for v in nodes)
        r = nxt
        if delta < 1e-13:
            break
    return r


__all__ = ["math"]
