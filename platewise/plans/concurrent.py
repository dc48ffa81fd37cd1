"""Submit independent Spark jobs at the same time.

Spark accepts jobs from several driver threads at once and shares the
executors between them, so tables that do not depend on each other (the
silver chains of orders, lines, members and totals; the marts of one
layer) are written concurrently instead of leaving executors idle while one
narrow stage finishes.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: dict[str, Callable[[], T]], workers: int = 8) -> dict[str, T]:
    """Run every task (each starts its own Spark jobs) and return their results by name."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
