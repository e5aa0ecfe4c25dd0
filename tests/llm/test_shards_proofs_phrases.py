"""Sharding, Merkle proofs and phrase mining, each against a brute-force version."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postflow.llm import manifest, phrases, sharding


def H(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each node's siblings before and after it, level by level."""
    proofs, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + 8] for k in range(0, len(nodes), 8)]
        for leaf, at in enumerate(where):
            run = runs[at // 8]
            proofs[leaf].append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
            where[leaf] = at // 8
        nodes = [H("".join(run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 9}, {"en": 1537, "de": 512, "fr": 513, None: 1}])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows = [(k, lang, H(f"{lang} {k}"), "extra") for lang, n in sizes.items() for k in range(n)]
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, size string")
    order = sorted(sizes, key=lambda lang: (lang is not None, lang))
    trees = {lang: brute_force_tree([H(f"{lang} {k}") for k in range(sizes[lang])]) for lang in order}
    root, last = brute_force_tree([trees[lang][0] for lang in order])
    got = manifest.proofs(leaves, "lang", "doc_id").withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == len(rows) and {r.root for r in got} == {r.folded for r in got} == {root}
    for r in got:
        subroot, inner = trees[r.lang]
        assert r.subroot == subroot and [tuple(s) for s in r.proof] == inner[r.doc_id] + last[order.index(r.lang)] and r["size"] == "extra"


def test_proofs_of_repeated_and_missing_keys_and_of_no_rows(spark):
    leaves = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "y")], "doc_id long, lang string, leaf string")
    got = manifest.proofs(leaves, "lang", "doc_id").collect()
    assert len(got) == 3 and {r.root for r in got} == {H("yxx")}
    assert manifest.proofs(leaves.limit(0), "lang", "doc_id").count() == 0


def test_digest_tells_null_from_empty_and_counts_bytes(spark):
    row = spark.createDataFrame([(7, "né", "", None)], "a long, b string, c string, d string")
    assert row.select(manifest.digest(*map(F.col, "abcd"))).first()[0] == H("1:73:né0:-")


def shards(spark, links: list, n_shards: int):
    docs = spark.createDataFrame([(k, link, 0) for k, link in enumerate(links)], "doc_id long, link string, n int")
    got = sharding.sharded(docs, "link", n_shards).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(links)))
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[k]) for k in range(n_shards)]
    assert sum(counts) == len(links) and max(counts) - min(counts) <= 1
    spread = defaultdict(set)
    for r in got:
        spread[r.link].add(r.shard)
    return spread


def test_shards_are_even_and_keep_links_together(spark):
    links = [f"pair {k // 2}" for k in range(200)] + ["hot"] * 300 + [f"one {k}" for k in range(300)] + [None] * 101
    spread = shards(spark, links, 10)
    together = [k for k in range(100) if len(spread[f"pair {k}"]) == 1]
    assert len(together) >= 95 and len(spread["hot"]) <= 5


@pytest.mark.parametrize("links", [[], ["a"], ["a"] * 7, [None] * 5, [f"{k // 4}" for k in range(64)]])
def test_shards_of_odd_tables(spark, links):
    shards(spark, links, 4)


def brute_force_phrases(docs, least: int):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.add((lang, " ".join(p), a, f[p[:k]], f[p[k:]], totals[lang], score))
    return found


def test_phrases_equal_those_of_a_plain_count(spark):
    draw = random.Random(3)
    vocabulary = ["the", "The", "of", "a", "New", "york", "é", "É", "city,", "hall.", "x\ty", "!", "\n", "\v", "b:c", "  "]
    docs = [(draw.choice(["en", "de", None]), " ".join(draw.choices(vocabulary, k=draw.choice([0, 3, 50, 400])))) for _ in range(120)]
    docs += [("en", "one long passage that repeats " * 90), ("en", docs[5][1]), ("en", None), ("de", ""), ("en", "spam " * 3000)]
    table = spark.createDataFrame([(a, b, 1) for a, b in docs], "lang string, text string, copies int")
    got = phrases.collocations(table, least=12)
    assert {tuple(r) for r in got.collect()} == brute_force_phrases(docs, 12)
    top = phrases.top_phrases(got, 5).collect()
    want = sorted((r for r in brute_force_phrases(docs, 12) if r[0] == "en"), key=lambda r: (-r[6], -r[2], r[1].encode()))[:5]
    assert [r.phrase for r in sorted((r for r in top if r.lang == "en"), key=lambda r: r.rank)] == [w[1] for w in want]


def test_phrases_of_no_text(spark):
    assert phrases.collocations(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0


def test_chunks_hold_every_word_once_outside_their_overlap():
    text = " ".join(f"w{k * k % 97}" for k in range(3000))
    cut = [c.split(" ") for c in phrases.chunks(text)]
    assert len(cut) > 10 and [w for c in cut for w in c[: -phrases.OVERLAP]] == text.split(" ")
