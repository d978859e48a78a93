"""Jobs of many queries do not pile up the shuffles of those that have ended."""

import time

from saldo.llm.components import connected_components


def _shuffle_files(spark) -> set:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {n for n in names if n.startswith("shuffle_")}


def test_components_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    links = spark.range(40).selectExpr("id as a", "id + 1 as b")
    found = connected_components(links)
    for _ in range(50):
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.2)
    assert not left
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)}
