"""Tables between the steps of an operator."""

import os
import time
import weakref

from content_triage.llm.storage import in_one_table, stored
from content_triage.llm.text import WordHashes, of_worker


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {name for name in files.split("\n") if "/shuffle_" in name}


def test_shuffles_of_earlier_steps_leave_the_disk(spark):
    before = shuffle_files(spark)
    rows = stored(spark.range(1000).repartition(3, "id").selectExpr("id", "id % 7 as n"), "rows")
    rows = stored(rows.groupBy("n").count(), "counts")
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert {r.n: r["count"] for r in rows.collect()} == {n: 1000 // 7 + (n < 1000 % 7) for n in range(7)}


def test_tables_of_finished_steps_leave_the_disk(spark):
    kept, steps = stored(spark.range(5), "kept"), []

    def make():
        steps.append(stored(kept.selectExpr("id * 2 as id"), "step"))
        steps.append(in_one_table(lambda: stored(steps[0].selectExpr("id + 1 as id"), "inner"), "step"))
        return steps[1].where("id > 1")

    folders = lambda table: {os.path.dirname(name.removeprefix("file:")) for name in table.inputFiles()}
    result = in_one_table(make, "result")
    assert sorted(r.id for r in result.collect()) == [3, 5, 7, 9]
    assert not any(os.path.exists(folder) for step in steps for folder in folders(step))
    assert kept.count() == 5


def test_workers_let_go_of_what_earlier_steps_remembered():
    words = weakref.ref(of_worker("first", WordHashes))
    assert of_worker("first", WordHashes) is words()
    of_worker("second", WordHashes)
    assert words() is None
