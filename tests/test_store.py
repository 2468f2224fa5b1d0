from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, PySparkException

from hireloom.session import materialize, get_shared_folder, short_lived_steps
from hireloom.sources.manifest import Manifest
from hireloom.sources.store import ConcurrentModificationError, Store
from hireloom.sources.tables import JOBS, Table
from tests.support import make_df, job, values

NOTES = Table("notes", "id STRING, text STRING", key=("id",))


def notes(spark, **texts):
    return make_df(
        spark, NOTES, [{"id": note_id, "text": text} for note_id, text in texts.items()]
    )


def test_appends_and_upserts_accumulate_and_survive_compaction(spark, store_of):
    store = store_of()
    store.commit(append={NOTES: notes(spark, a="1", b="1")})
    store.commit(upsert={NOTES: notes(spark, b="2", c="2")})
    store.commit(upsert={NOTES: notes(spark, c="3")})
    store.commit(append={NOTES: notes(spark, d="4")})
    expected = [("a", "1"), ("b", "2"), ("c", "3"), ("d", "4")]
    assert values(store.reopened().read(NOTES), "id text") == expected
    store.compact(NOTES)
    assert values(store.reopened().read(NOTES), "id text") == expected


def test_failed_commit_publishes_no_changes(spark, store_of):
    store = store_of(jobs=[job("a")])
    store.set_mark("done", True)
    with pytest.raises(PySparkException, match="disk on fire"):
        store.commit(
            replace={
                JOBS: JOBS.empty(spark),
                NOTES: spark.range(1).selectExpr("raise_error('disk on fire') AS id"),
            }
        )
    assert values(store.reopened().read(JOBS), "id") == ["a"]
    assert store.reopened().mark("done") is None


def test_commit_does_not_modify_input_tables(spark, store_of):
    store = store_of(jobs=[job("a")])
    store.commit(replace={JOBS: make_df(spark, JOBS, [job("b")])})
    assert values(store.read(JOBS), "id") == ["b"]
    assert values(JOBS.read(spark, store.data_dir), "id") == ["a"]


def test_concurrent_commits_conflict_only_on_shared_tables(spark, store_of):
    store = store_of()
    independent_store = store.reopened()
    conflicting_store = store.reopened()
    store.commit(append={NOTES: notes(spark, a="1")})
    independent_store.commit(append={JOBS: make_df(spark, JOBS, [job("a")])})
    assert values(independent_store.read(NOTES), "id") == ["a"]
    with pytest.raises(ConcurrentModificationError, match="notes"):
        conflicting_store.commit(append={NOTES: notes(spark, a="2")})


def test_missing_input_table_raises_but_new_store_is_empty(spark, tmp_path):
    with pytest.raises(AnalysisException):
        Store(spark, str(tmp_path / "store"), str(tmp_path)).read(JOBS)
    assert Store(spark, str(tmp_path / "store")).read(JOBS).isEmpty()


def test_short_lived_steps_cleans_up_only_folders_created_in_scope(spark):
    outer_df = materialize(spark.range(1))
    with short_lived_steps(spark):
        folder = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path).parent
        assert folder.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert not folder.exists()
    assert outer_df.count() == 1


def test_compacts_small_commits_without_rewriting_large_commit(
    spark, store_of, monkeypatch
):
    monkeypatch.setattr("hireloom.sources.store._MANY_FOLDERS", 3)
    store = store_of()
    store.commit(
        upsert={NOTES: spark.range(20_000).selectExpr("id", "md5(string(id)) AS text")}
    )
    large_commit_path = store.last_change(NOTES)[0]
    for i in range(7):
        new_jobs_df = make_df(spark, JOBS, [job(str(i))])
        store.commit(
            upsert={NOTES: notes(spark, **{"0": str(i), str(i + 1): "new"})},
            append={JOBS: new_jobs_df},
        )
    manifest = Manifest.latest(spark, store.root, None)
    assert manifest.tables["notes"]["updates"][0] == large_commit_path
    assert (
        len(manifest.tables["notes"]["updates"]) <= 5
        and len(manifest.tables["jobs"]["folders"]) <= 5
    )
    expected = [("0", "6"), *((str(i), "new") for i in range(1, 8))]
    assert (
        store.read(NOTES).count(),
        values(store.read(NOTES).filter("length(text) < 9"), "id text"),
    ) == (20_000, expected)
    assert values(
        store.read_matching(NOTES, notes(spark, **{"0": "", "3": ""}), ["id"]), "text"
    ) == ["6", "new"]
    assert values(store.read(JOBS), "id") == list("0123456")
