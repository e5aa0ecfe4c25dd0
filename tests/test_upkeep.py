"""Repair, refresh and erasure of the archive and the store, also after a crash."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from postflow.plans import upkeep_jobs
from postflow.sinks import partitions, summary_store
from postflow.sinks.line_archive import LineArchive
from postflow.sinks.summary_store import DocumentStore, SummaryStore
from postflow.sources import tables
from tests import plain
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_repair_gives_each_value_as_often_as_the_fuller_table(spark, tmp_path, folder):
    path = data_dir(folder)
    topic = Counter(r["value"] for r in plain.rows(path, "topic_messages") if r["value"] is not None)
    lines = Counter(r["value"] for r in plain.rows(path, "archive_lines"))
    for _ in range(2):
        got = upkeep_jobs.archive_gap_repair(spark, path, f"{tmp_path}/archive").collect()
        assert Counter(r["value"] for r in got) == topic | lines


def expected_archive(path: str, user: str) -> tuple[Counter, set]:
    """The lines left, and the ids of the user's posts."""
    lines = plain.rows(path, "archive_lines")
    docs = [plain.parsed(r["value"]) for r in lines + plain.rows(path, "topic_messages")]
    ids = {plain.post_id(d) for d in docs if d and d.get("user_name") == user} - {None}
    ids |= {r["_id"] for r in plain.rows(path, "stored_summaries") if r["user_name"] == user}
    left = [r for r in lines if not (d := plain.parsed(r["value"])) or (d.get("user_name") != user and plain.post_id(d) not in ids)]
    return Counter((r["value"], r["run_file"]) for r in left), ids


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("user", [upkeep_jobs.DEFAULT_USER, "nobody of this name"])
def test_erasing_a_user_leaves_all_other_rows(spark, tmp_path, folder, user):
    path = data_dir(folder)
    lines, ids = expected_archive(path, user)
    for _ in range(2):
        got = upkeep_jobs.erase_user(spark, path, user, str(tmp_path)).collect()
        assert Counter((r["value"], r["run_file"]) for r in got) == lines
        store = SummaryStore(spark, f"{tmp_path}/summaries").read().collect()
        assert sorted(map(plain.as_summary, store), key=repr) == sorted((r for k, r in plain.stored(path).items() if k not in ids), key=repr)


def test_an_erasure_that_crashed_is_completed(spark, tmp_path, monkeypatch):
    """The run dies when the store is to be erased, after the archive, and again while files are replaced."""
    path = data_dir("sf0.001")
    lines, ids = expected_archive(path, upkeep_jobs.DEFAULT_USER)

    def crash(*args):
        raise RuntimeError("crash")

    for module, name in ((partitions, "_put_in_place"), (summary_store.SummaryStore, "erase")):
        with monkeypatch.context() as patched:
            patched.setattr(module, name, crash)
            with pytest.raises(RuntimeError):
                upkeep_jobs.erase_user(spark, path, root=str(tmp_path))
    # The user's messages are no longer on the topic: the noted ids must do.
    archive, store = LineArchive(spark, f"{tmp_path}/archive"), SummaryStore(spark, f"{tmp_path}/summaries")
    upkeep_jobs.erase(archive, store, tables.topic_messages(spark, path).limit(0), upkeep_jobs.DEFAULT_USER)
    assert Counter((r["value"], r["run_file"]) for r in archive.read().collect()) == lines
    assert not {r["_id"] for r in store.read().collect()} & ids


def test_erasing_touches_only_files_with_the_users_lines(spark, tmp_path):
    archive = LineArchive(spark, f"{tmp_path}/archive")
    line = '{"id":%d,"text":"t","user_name":"%s"}'
    rows = [(line % (1, "a"), "run1"), (line % (2, "b"), "run2"), ("", "run2"), (line % (1, "b"), "run3"), ("{", "run3")]
    archive.seed(spark.createDataFrame(rows, "value string, run_file string"))
    before = {p: p.stat().st_mtime_ns for p in tmp_path.glob("archive/run_file=run2/*.parquet")}
    upkeep_jobs.erase(archive, SummaryStore(spark, f"{tmp_path}/store"), spark.createDataFrame([], "value string"), "a")
    assert {p: p.stat().st_mtime_ns for p in tmp_path.glob("archive/run_file=run2/*.parquet")} == before
    assert sorted(map(tuple, archive.read().collect())) == sorted([rows[1], rows[2], rows[4]])


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_as_documents(spark, tmp_path, folder):
    path = data_dir(folder)
    want = {k: dict(zip(("_id", "user_name", "location", "created"), r)) | {"hashtags": [{"hashtag": t} for t in r[4]]} for k, r in plain.merged(path).items()}
    want = {k: {f: v for f, v in r.items() if v is not None} for k, r in want.items()}
    first = None
    for _ in range(2):
        got = upkeep_jobs.summary_store_documents(spark, path, f"{tmp_path}/documents").collect()
        assert len(got) == len(want) and {r["_id"]: json.loads(r["document"]) for r in got} == want
        assert first is None or sorted(got) == first
        first = sorted(got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_takes_the_archives_summaries(spark, tmp_path, folder):
    path = data_dir(folder)
    want = plain.merged(path)
    lines = sorted(plain.rows(path, "archive_lines"), key=lambda r: (int(r["run_file"].rsplit("+")[-1]), r["value"]))
    rebuilt = {}
    for r in lines:
        p = plain.post(r["value"])
        if p and plain.tags(p["text"]):
            rebuilt.setdefault(p["id"], plain.summary(p))
    want |= rebuilt
    store = f"{tmp_path}/store"
    for _ in range(2):
        got = upkeep_jobs.summary_store_refresh(spark, path, store).collect()
        files = sorted((p, p.stat().st_mtime_ns) for p in tmp_path.glob("store/id_block=*/*.parquet"))
        assert sorted(map(plain.as_summary, got), key=repr) == sorted(want.values(), key=repr)
    upkeep_jobs.summary_store_refresh(spark, path, store)
    assert files == sorted((p, p.stat().st_mtime_ns) for p in tmp_path.glob("store/id_block=*/*.parquet"))


@pytest.mark.parametrize("kind", [SummaryStore, DocumentStore])
def test_interrupted_seeding_is_completed(spark, tmp_path, kind):
    """A folder with some of the rows, but no mark of a complete write, as a crash leaves it."""
    summaries = tables.stored_summaries(spark, data_dir("sf0.001"))
    store, half = kind(spark, f"{tmp_path}/store"), kind(spark, f"{tmp_path}/half")
    half.seed(summaries.where("_id % 2 = 0"))
    half._append(summaries.limit(0))
    (tmp_path / "half" / "_SUCCESS").unlink()
    for s in (store, half):
        s.seed(summaries)
    assert sorted(half.read().collect()) == sorted(store.read().collect()) and store.read().count() == summaries.count()
