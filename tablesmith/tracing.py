"""Building a plan without reading data, so that a whole spec can be checked before any of it runs.

Inside :func:`no_jobs` operators only build plans. One that must read or write data to know its
result calls :func:`reads_data` first, which ends the trace there.
"""

from __future__ import annotations

from contextlib import contextmanager
from contextvars import ContextVar

_tracing: ContextVar[bool] = ContextVar("tracing", default=False)


class NeedsData(Exception):
    """The plan cannot be built further without reading or writing data."""


@contextmanager
def no_jobs(enabled: bool = True):
    """Start no Spark job inside the block."""
    token = _tracing.set(enabled)
    try:
        yield
    finally:
        _tracing.reset(token)


def tracing() -> bool:
    return _tracing.get()


def reads_data() -> None:
    """Called by an operator before it runs a job while its plan is built."""
    if tracing():
        raise NeedsData
