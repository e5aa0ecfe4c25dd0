"""The rules for messages, tags and words in plain Python, to compare jobs with."""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def parsed(value: str | None) -> dict | None:
    """The JSON object of a value, else None."""
    try:
        doc = json.loads(value or "")
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def post_id(doc: dict | None) -> int | None:
    found = (doc or {}).get("id")
    return found if type(found) is int and -(2**63) <= found < 2**63 else None


def post(value: str | None) -> dict | None:
    """The post fields of a valid message, else None."""
    doc = parsed(value)
    if post_id(doc) is None or type(doc.get("text")) is not str:
        return None
    return {k: doc.get(k) if type(doc.get(k)) in (int, str) else None for k in ("id", "text", "created", "user_name", "location")}


def tags(text: str) -> list[str]:
    tokens = text.rstrip(" ").split(" ")
    return [t[1:] for t in tokens if t.startswith("#")] if len(tokens) > 1 else []


def clean_words(text: str) -> list[str]:
    return re.sub(r"[^a-zA-Z \t\n\v\f\r]", "", text).lower().split()


def distinct_posts(folder: str) -> dict[int, dict]:
    """Each valid topic post from its earliest message."""
    found = {}
    for m in sorted(rows(folder, "topic_messages"), key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        if p := post(m["value"]):
            found.setdefault(p["id"], p)
    return found


def summary(p: dict) -> tuple:
    location = "null" if p["location"] is None else p["location"]
    return p["id"], p["user_name"], location, p["created"], tuple(tags(p["text"]))


def stored(folder: str) -> dict[int, tuple]:
    return {r["_id"]: (r["_id"], r["user_name"], r["location"], r["created"], tuple(t["hashtag"] for t in r["hashtags"])) for r in rows(folder, "stored_summaries")}


def merged(folder: str) -> dict[int, tuple]:
    """The summary store after the topic was merged into it.

    Each id not stored takes its earliest message that has a tag.
    """
    found = stored(folder)
    for m in sorted(rows(folder, "topic_messages"), key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        p = post(m["value"])
        if p and tags(p["text"]):
            found.setdefault(p["id"], summary(p))
    return found


def as_summary(r) -> tuple:
    return r["_id"], r["user_name"], r["location"], r["created"], tuple(t["hashtag"] for t in r["hashtags"])


def bm25(n: int, d: int, f: int, length: int, mean: float) -> float:
    return math.log(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)
