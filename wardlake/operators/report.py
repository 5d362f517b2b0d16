"""Reporting on how a run applied user-defined formulas and score components."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Row

logger = logging.getLogger(__name__)


class UnusableSetting(ValueError):
    """Raised in strict mode when a formula or score component cannot be applied."""


class CheckResult(NamedTuple):
    """The audit result for a component's input or a total: ``ok``, ``warning`` or ``skipped``."""

    check_name: str
    n_values: int = 0
    min_value: float | None = None
    max_value: float | None = None
    n_flagged: int = 0
    status: str = "skipped"


CHECK_SCHEMA = """check_name string, n_values bigint, min_value double, max_value double,
    n_flagged bigint, status string"""


@dataclass
class RunReport:
    """Tracks each score component's input column, what was skipped and why, and the components
    excluded from their total. An audit adds its ``checks`` and sample ``high_totals`` per score.

    Every entry is also logged. In ``strict`` mode, skipping raises ``UnusableSetting``.
    """

    strict: bool = False
    used: dict[str, str] = field(default_factory=dict)
    skipped: dict[str, str] = field(default_factory=dict)
    left_out: list[str] = field(default_factory=list)
    checks: list[CheckResult] = field(default_factory=list)
    high_totals: dict[str, list[Row]] = field(default_factory=dict)

    def use(self, name: str, column_name: str) -> None:
        """Record that ``name`` is computed from the column ``column_name``."""
        logger.info("%s uses the column %r", name, column_name)
        self.used[name] = column_name

    def skip(self, name: str, reason: str) -> None:
        """Record that ``name`` cannot be computed, or raise in strict mode."""
        if self.strict:
            raise UnusableSetting(f"{name}: {reason}")
        logger.warning("Skipped %s: %s", name, reason)
        self.skipped[name] = reason

    def leave_out(self, name: str) -> None:
        """Record that component ``name`` is invalid in every row and excluded from the total."""
        logger.warning("%s is invalid in every row and left out of the total", name)
        self.left_out.append(name)

    def note(self, check: CheckResult) -> None:
        """Record the outcome of a ``check``."""
        logger.log(
            logging.INFO if check.status == "ok" else logging.WARNING, "%s", check
        )
        self.checks.append(check)

    def show_high_totals(self, name: str, examples: list[Row]) -> None:
        """Record example rows in which the score ``name`` is suspiciously high."""
        logger.warning("Examples of a high %s: %s", name, examples)
        self.high_totals[name] = examples
