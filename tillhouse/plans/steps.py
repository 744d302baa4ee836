"""Concurrent, resumable execution of one Spark action per table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillhouse.storage.files import exists, join_path, publish_text

logger = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")
MAX_CONCURRENT_ACTIONS = 16


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    after: Mapping[Item, Iterable[Item]] | None = None,
) -> dict[Item, Result]:
    """Run `action` on all items concurrently, so one table's stragglers don't idle the cluster.

    Each item waits for its dependencies in `after` and is skipped if any of them fails.
    Dependencies not in `items` are ignored. All calls finish before this returns or raises the
    first error.
    """
    items = list(items)
    dependencies = {
        item: set(items).intersection((after or {}).get(item, ())) for item in items
    }
    futures: dict[Item, Future] = {}

    def run_item(item: Item) -> Result:
        for dependency in dependencies[item]:
            futures[dependency].result()
        return action(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        for item in TopologicalSorter(dependencies).static_order():
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(run_item), item
            )
    return {item: futures[item].result() for item in items}


@dataclass(frozen=True)
class ProgressTracker:
    """Persists a run's completed steps as marker files in `folder`, if one is set.

    `on_finished` is called with each step's name, such as `transform/orders`, once it is recorded.
    """

    spark: SparkSession
    folder: str | None = None
    on_finished: Callable[[str], None] | None = None

    def run(
        self,
        phase: str,
        action: Callable[[str], object],
        tables: Iterable[str],
        after: Mapping[str, Iterable[str]] | None = None,
    ) -> None:
        """Run `action` concurrently on the tables not yet completed in this phase."""
        run_concurrently(
            self.spark, lambda table: self._once(phase, action, table), tables, after
        )

    def _once(self, phase: str, action: Callable[[str], object], table: str) -> None:
        step = f"{phase}/{table}"
        if self.folder and exists(self.spark, join_path(self.folder, step)):
            logger.info("skipping %s, which is finished", step)
            return
        action(table)
        if self.folder:
            publish_text(self.spark, join_path(self.folder, step), "finished\n")
        logger.info("finished %s", step)
        if self.on_finished:
            self.on_finished(step)
