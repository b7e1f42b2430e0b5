"""Test helpers for capturing physical plans and counting scanned, shuffled and sorted rows."""

import threading
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tests.compare import settings


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[Callable[[], list[str]]]:
    """Record the physical plan of each DataFrame written, checkpointed or collected in the block.

    Yields a function that returns and clears the plans recorded so far for the calling thread.
    """
    plans_by_thread = defaultdict(list)

    def patch_action(cls: type, method_name: str):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            plans_by_thread[threading.get_ident()].append(get_physical_plan(df))
            return original(self, *args, **kwargs)

        return mock.patch.object(cls, method_name, wrapper)

    with (
        patch_action(DataFrameWriter, "parquet"),
        patch_action(ClassicDataFrame, "checkpoint"),
        patch_action(ClassicDataFrame, "collect"),
        patch_action(ClassicDataFrame, "toArrow"),
    ):
        yield lambda: plans_by_thread.pop(threading.get_ident(), [])


def count_scanned_rows(rows: DataFrame) -> int:
    """Execute the query and return the number of rows output by its Parquet scans."""
    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = rows.select("*")
        executed_df.collect()
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    parquet_scans = (
        scan for scan in scans if scan.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def count_shuffled_rows(rows: DataFrame) -> int:
    """Execute the query and return the number of shuffle records written."""
    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = rows.select("*")
        executed_df.collect()
    stack = [executed_df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def rows_sorted(rows: DataFrame) -> int:
    """Execute the query and return the number of input rows across its Sort nodes."""

    def count_output_rows(node) -> int:
        for metric_name in ("numOutputRows", "shuffleRecordsWritten"):
            if node.metrics().contains(metric_name):
                return node.metrics().apply(metric_name).value()
        return count_output_rows(node.children().head())

    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = rows.select("*")
        executed_df.collect()
    stack = [executed_df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Sort":
            total += count_output_rows(node)
    return total
