"""Letting a stream, the hourly run and the upkeep jobs work on one lake at the same time.

Each of them reads silver, stages a result and commits it. Were another to commit in between, a compaction
would throw away the rows that a load had just added, and two loads would both add the same file. So the
jobs of one process take turns. A job that another process overtakes has its commit refused, and starts
again from what the lake holds then.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps
from threading import RLock
from typing import Concatenate, ParamSpec, TypeVar
from weakref import WeakValueDictionary

from gaugelake.sources.lake import Lake

log = logging.getLogger(__name__)

P, T = ParamSpec("P"), TypeVar("T")

MAX_ATTEMPTS = 4

_turns: WeakValueDictionary[str, RLock] = WeakValueDictionary()
_registry_lock = RLock()


def takes_turns(
    job: Callable[Concatenate[Lake, P], T],
) -> Callable[Concatenate[Lake, P], T]:
    """Make a job wait for the process's other jobs on its lake, and repeat it if it failed while silver changed.

    The job must be safe to repeat. Besides a refused commit, being overtaken can show as a missing file
    in any task, so it is silver's version that decides and not the kind of error.
    """

    @wraps(job)
    def run(lake: Lake, *arguments: P.args, **options: P.kwargs) -> T:
        with _get_lake_lock(lake):
            for _ in range(MAX_ATTEMPTS - 1):
                version = lake.silver.version()
                try:
                    return job(lake, *arguments, **options)
                except Exception:
                    if lake.silver.version() == version:
                        raise
                    log.warning(
                        "%s: silver changed meanwhile, starting again",
                        job.__name__,
                        exc_info=True,
                    )
            return job(lake, *arguments, **options)

    return run


def _get_lake_lock(lake: Lake) -> RLock:
    with _registry_lock:
        return _turns.setdefault(lake.uri, RLock())
