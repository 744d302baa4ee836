"""Tests for running actions concurrently with dependencies."""

from __future__ import annotations

from threading import Event

import pytest

from tillhouse.plans.steps import run_concurrently


def test_step_waits_only_for_its_dependencies(spark):
    done_events = {name: Event() for name in ("slow", "child", "parent")}

    def action(name: str) -> bool:
        ordering_checks = {
            "slow": lambda: done_events["child"].wait(30),
            "child": done_events["parent"].is_set,
        }
        result = ordering_checks.get(name, lambda: True)()
        done_events[name].set()
        return result

    results = run_concurrently(
        spark, action, done_events, after={"child": ["parent", "not asked for"]}
    )
    assert results == dict.fromkeys(done_events, True)


def test_failure_skips_only_downstream_steps(spark):
    called = []

    def action(name: str) -> None:
        called.append(name)
        if name == "parent":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_concurrently(
            spark, action, ["child", "parent", "other"], after={"child": ["parent"]}
        )
    assert sorted(called) == ["other", "parent"]
