"""Retry logic for idempotent operations."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from time import sleep
from typing import TypeVar

logger = logging.getLogger(__name__)

T = TypeVar("T")


@dataclass(frozen=True)
class RetryPolicy:
    """Try up to ``attempts`` times, with exponential backoff from two seconds to ``max_wait``."""

    attempts: int = 3
    max_wait: float = 10

    def run(
        self, operation: Callable[[int], T], description: str, prior_attempts: int = 0
    ) -> T:
        """Call ``operation`` with the 1-based attempt number, raising if the final attempt fails.

        ``prior_attempts`` is the number of attempts that have already failed elsewhere. It must be
        less than ``attempts``.
        """
        for attempt in range(prior_attempts + 1, self.attempts):
            try:
                return operation(attempt)
            except Exception:
                logger.warning(
                    "Attempt %d at %s failed.", attempt, description, exc_info=True
                )
                sleep(min(2**attempt, self.max_wait))
        return operation(self.attempts)
