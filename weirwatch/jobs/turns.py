"""Concurrency control that prevents lost updates when several jobs write to the same store."""

import threading
from collections.abc import Callable

from weirwatch.sources.store import Mark, Store, StoreConflict

# Counts equipment removals. Jobs that reference registry rows require it to stay unchanged until they commit.
REMOVALS_MARK = "removals"

_MAX_ATTEMPTS = 5
_STORE_LOCKS: dict[str, threading.RLock] = {}


def run_with_lock_and_retry(store: Store, job: Callable[[Store], None]) -> None:
    """Run an idempotent ``job`` against the latest version of the store.

    Jobs in the same application are serialized by a per-store lock to prevent starvation. A job that
    conflicts with another application's commit is retried.
    """
    with _STORE_LOCKS.setdefault(store.location, threading.RLock()):
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            store.refresh()
            try:
                return job(store)
            except StoreConflict:
                if not attempts_left:
                    raise


def require_unchanged(store: Store, mark_name: str) -> Mark:
    """Return a no-op change that causes a commit conflict if another job has updated the mark."""
    return Mark(mark_name, store.mark(mark_name))
