"""Fault injection helpers for simulating a crash partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(owner: object, step: str) -> Iterator[None]:
    """Patch ``step`` on a module or class to crash, and assert that the block raises the error."""
    with patch.object(owner, step, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        yield
