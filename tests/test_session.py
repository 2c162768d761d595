"""Where jobs may keep their data, and jobs that run at the same time."""

import threading

import pytest

from panelcast.session import at_once, shared_by_executors


@pytest.mark.parametrize(
    "master, scheme, shared",
    [
        ("local", "file", True),
        ("local[8]", "file", True),
        ("local-cluster[2,1,1024]", "file", False),
        ("yarn", "file", False),
        ("spark://host:7077", "file", False),
        ("yarn", "hdfs", True),
        ("k8s://https://host", "s3a", True),
    ],
)
def test_a_cluster_needs_shared_storage(master, scheme, shared):
    assert shared_by_executors(master, scheme) is shared


def test_tasks_run_at_the_same_time_and_keep_their_order(spark):
    both = threading.Barrier(2, timeout=60)

    def task(n):
        both.wait()
        return spark.range(n).count()

    assert at_once(spark, [lambda: task(3), lambda: task(5)]) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        at_once(spark, [lambda: 1 / 0, lambda: 1])
