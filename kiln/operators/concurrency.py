"""Run independent Spark jobs of one layer at the same time.

Tables of a layer do not depend on each other, so their jobs are submitted
from a small pool of driver threads; the scheduler runs them side by side on
the executors. Every task runs to the end, and failures are collected per
table instead of stopping the others.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_independent(tasks: dict[str, Callable[[], object]], workers: int = 5) -> tuple[dict, dict]:
    """Run every task; return (results by name, errors by name)."""
    results, errors = {}, {}
    if not tasks:
        return results, errors
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as exc:
                errors[name] = exc
    return results, errors
