"""Table versions: changes rewrite only the files they touch, and a commit shows all its tables at once."""

from __future__ import annotations

import os

from lendlake.sources import store
from lendlake.sources.store import Commit, append_rows, finished_commits, read_current, replace_rows, write_version


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_untouched_files_stay(spark, scratch_dir):
    base_path = os.path.join(scratch_dir, "base table")  # a blank in the path
    spark.range(1000).selectExpr("id", "'old' as v").repartitionByRange(10, "id").write.parquet(base_path)
    base = spark.read.parquet(base_path)
    changes = spark.createDataFrame([(5, "new"), (7, "new"), (2000, "new")], "id long, v string")
    written = replace_rows(changes, scratch_dir, "t", ["id"], base)
    now = read_current(spark, scratch_dir, "t")
    assert rows(now) == sorted([(i, "new" if i in (5, 7) else "old") for i in range(1000)] + [(2000, "new")])
    assert len(set(now.inputFiles()) & set(base.inputFiles())) == 9
    assert spark.read.parquet(written).count() < 150

    before = set(now.inputFiles())
    replace_rows(changes.where("id = 2000").selectExpr("id", "'newer' as v"), scratch_dir, "t", ["id"], base)
    append_rows(spark.createDataFrame([(2001, "added")], "id long, v string"), scratch_dir, "t")
    again = read_current(spark, scratch_dir, "t")
    assert again.where("v in ('newer', 'added')").count() == 2 and again.count() == 1002
    assert len(before - set(again.inputFiles())) == 1
    # Rows added since the last version are part of the table for the next change.
    replace_rows(changes.where("id = 5"), scratch_dir, "t", ["id"], base)
    assert read_current(spark, scratch_dir, "t").count() == 1002


def test_replacing_in_a_new_table(spark, scratch_dir):
    one = spark.createDataFrame([(1, "a")], "id long, v string")
    replace_rows(one, scratch_dir, "t", ["id"])
    replace_rows(one.selectExpr("id", "'b' as v"), scratch_dir, "t", ["id"])
    replace_rows(one.where("false"), scratch_dir, "t", ["id"])
    assert rows(read_current(spark, scratch_dir, "t")) == [(1, "b")]


def test_a_commit_shows_all_tables_at_once(spark, scratch_dir):
    one, two = (spark.createDataFrame([(i, "a")], "id long, v string") for i in (1, 2))
    write_version(one, scratch_dir, "t")
    given_up = Commit(scratch_dir, "day-1")
    replace_rows(two, scratch_dir, "t", ["id"], commit=given_up)
    commit = Commit(scratch_dir, "day-1")
    replace_rows(one.selectExpr("id", "'b' as v"), scratch_dir, "t", ["id"], commit=commit)
    append_rows(two, scratch_dir, "u", commit=commit)
    assert rows(read_current(spark, scratch_dir, "t")) == [(1, "a")]
    assert read_current(spark, scratch_dir, "u") is None and finished_commits(spark, scratch_dir) == {}
    commit.finish(spark)
    assert rows(read_current(spark, scratch_dir, "t")) == [(1, "b")]
    assert rows(read_current(spark, scratch_dir, "u")) == [(2, "a")]
    assert list(finished_commits(spark, scratch_dir).values()) == ["day-1"]


def test_a_later_change_writes_little_of_a_table_anew(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_FILE", 100, raising=False)
    base = spark.range(1000, numPartitions=1).selectExpr("id", "'old' as state")
    change = spark.createDataFrame([(5, "new")], "id long, state string")
    store.replace_rows(change, scratch_dir, "loans", ["id"], base=_stored(spark, base, scratch_dir))
    path = store.replace_rows(change.selectExpr("id + 1 as id", "state"), scratch_dir, "loans", ["id"])
    assert spark.read.parquet(path).count() <= 101
    rows = {r.id: r.state for r in store.read_current(spark, scratch_dir, "loans").collect()}
    assert rows == {i: "new" if i in (5, 6) else "old" for i in range(1000)}


def _stored(spark, rows, folder):
    rows.write.parquet(f"{folder}/base")
    return spark.read.parquet(f"{folder}/base")
