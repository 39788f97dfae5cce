"""Marts are published by version: overlapping builds, readers during a rebuild, failed builds."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from supplymart.plans import builds
from supplymart.sources.marts import MartBuild, mart_root, read_mart, superseded_marts
from tests.conftest import DATA_ROOT


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="supplymart-marts-")


def _publish(spark, root, value, names=("a", "b")):
    with MartBuild(spark, root) as build:
        for name in names:
            build.write(name, spark.range(50).selectExpr("id", f"{value} AS v"))


def _values(df):
    return {r.v for r in df.select("v").distinct().collect()}


def test_reader_keeps_the_version_it_opened(spark, root):
    _publish(spark, root, 1)
    opened = read_mart(spark, root, "a")
    _publish(spark, root, 2)
    assert _values(opened) == {1} and opened.count() == 50
    assert _values(read_mart(spark, root, "a")) == {2}


def test_tables_of_a_build_appear_together(spark, root):
    _publish(spark, root, 1)
    build = MartBuild(spark, root)
    build.write("a", spark.range(3).selectExpr("id", "2 AS v"))
    assert _values(read_mart(spark, root, "a")) == {1}
    assert _values(build.read("a")) == {2}
    build.write("b", spark.range(3).selectExpr("id", "2 AS v"))
    build.publish()
    assert _values(read_mart(spark, root, "a")) == _values(read_mart(spark, root, "b")) == {2}


def test_failed_build_changes_nothing_and_leaves_no_files(spark, root):
    _publish(spark, root, 1)
    with pytest.raises(ZeroDivisionError), MartBuild(spark, root) as build:
        build.write("a", spark.range(3).selectExpr("id", "2 AS v"))
        1 / 0
    assert _values(read_mart(spark, root, "a")) == {1}
    assert len(os.listdir(f"{root}/a")) == 1


def test_builds_of_other_tables_keep_these(spark, root):
    _publish(spark, root, 1)
    _publish(spark, root, 2, names=["b"])
    assert _values(read_mart(spark, root, "a")) == {1} and _values(read_mart(spark, root, "b")) == {2}
    assert [os.path.basename(os.path.dirname(p)) for p in superseded_marts(spark, root)] == ["b"]
    with pytest.raises(FileNotFoundError, match="nothing"):
        read_mart(spark, root, "nothing")


def test_overlapping_builds_all_succeed_and_readers_see_whole_versions(spark, root):
    _publish(spark, root, 0)
    with ThreadPoolExecutor(8) as pool:
        writes = [pool.submit(_publish, spark, root, v) for v in range(1, 7)]
        reads = [pool.submit(lambda: read_mart(spark, root, "a")) for _ in range(20)]
        for write in writes:
            write.result()
        for read in reads:
            table = read.result()
            assert table.count() == 50 and len(_values(table)) == 1


def test_two_core_builds_at_once(spark):
    source = os.path.join(DATA_ROOT, "sf0.001")
    expected = sorted(builds.build_core_marts(spark, source).collect())
    with ThreadPoolExecutor(2) as pool:
        both = [pool.submit(lambda: sorted(builds.build_core_marts(spark, source).collect())) for _ in range(2)]
        assert [b.result() for b in both] == [expected] * 2
    root = mart_root(spark, source)
    assert {name: read_mart(spark, root, name).count() for name, _ in expected} == dict(map(tuple, expected))
