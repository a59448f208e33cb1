"""Errors raised by operators and specs."""

from __future__ import annotations

from collections.abc import Iterable


class StepError(ValueError):
    """A step cannot run; ``step`` names the operator and ``columns`` the culprits."""

    def __init__(self, step: str, message: str, columns: Iterable[str] = ()):
        self.step = step
        self.columns = list(columns)
        super().__init__(f"{step}: {message}")


class MissingColumnsError(StepError):
    """A strict step names columns the table does not have."""

    def __init__(self, step: str, columns: Iterable[str]):
        cols = list(columns)
        super().__init__(step, "unknown column(s): " + ", ".join(repr(c) for c in cols), cols)


class ExistingColumnsError(StepError):
    """A strict step would overwrite columns that already exist."""

    def __init__(self, step: str, columns: Iterable[str]):
        cols = list(columns)
        super().__init__(step, "column(s) already exist: " + ", ".join(repr(c) for c in cols), cols)


class TooManyValuesError(StepError):
    """A discovery pass found more distinct values than the allowed cap."""


class SpecError(StepError):
    """A pipeline spec is malformed or names an unknown step."""
