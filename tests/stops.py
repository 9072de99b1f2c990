"""Fault injection helpers that simulate a process crash in the middle of a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from gaugelake.sources.storage import Storage


class Stopped(Exception):
    pass


@contextmanager
def stop_at(step: int = 0, touching: str = "") -> Iterator[None]:
    """Make ``Storage.move`` and ``Storage.mark`` raise ``Stopped``, starting at call ``step`` (zero-based).

    Only calls whose target path contains ``touching`` are counted. After the first failure, all calls fail.
    """
    call_counter, failed_calls = count(), []

    def inject_failure(operation):
        def wrapper(storage, *paths):
            if failed_calls or (touching in paths[-1] and next(call_counter) == step):
                failed_calls.append(paths)
                raise Stopped(paths[-1])
            return operation(storage, *paths)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Storage, "move", inject_failure(Storage.move))
        patch.setattr(Storage, "mark", inject_failure(Storage.mark))
        yield
