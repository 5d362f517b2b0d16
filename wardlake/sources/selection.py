"""User-configured items, concepts and limits for exports that do not include them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from wardlake.operators.report import UnusableSetting

EVENT_TABLES = ("chartevents", "labevents", "inputevents", "outputevents")


@dataclass(frozen=True)
class Concept:
    """A standard concept, the source ``items`` that map to it, and its plausible range, if any."""

    concept_id: int
    name: str
    items: Sequence[int]
    limits: Sequence[float] | None = None
    domain: str = "Measurement"
    vocabulary: str = "local"


@dataclass(frozen=True)
class Selection:
    """The bronze item allow list for each event table, and the ``concepts`` mapped in silver.

    Validation rejects duplicate item mappings and duplicate or inverted concept limits.
    """

    allow_list: Mapping[str, Sequence[int]]
    concepts: Sequence[Concept] = ()

    def __post_init__(self) -> None:
        bounded_concepts = [c for c in self.concepts if c.limits]
        violations = {
            "unknown event tables": set(self.allow_list) - set(EVENT_TABLES),
            "items mapped twice": _find_duplicates(
                item for c in self.concepts for item in c.items
            ),
            "concepts with limits twice": _find_duplicates(
                c.concept_id for c in bounded_concepts
            ),
            "limits upside down": {
                c.name for c in bounded_concepts if c.limits[0] > c.limits[1]
            },
        }
        for reason, invalid_values in violations.items():
            if invalid_values:
                raise UnusableSetting(
                    f"The selection has {reason}: {sorted(invalid_values)}"
                )

    @classmethod
    def from_entries(cls, config: Mapping[str, Any]) -> Selection:
        """Build a selection from a parsed settings file whose keys match the field names."""
        return cls(
            config["allow_list"],
            [Concept(**entry) for entry in config.get("concepts", ())],
        )

    def lookup_rows(self) -> dict[str, list[tuple]]:
        """Return the rows of the parameter mapping and physiological limits lookup tables."""
        return {
            "parameter_mapping": [
                (item, c.name, c.concept_id, c.name, c.domain, c.vocabulary)
                for c in self.concepts
                for item in c.items
            ],
            "physiological_limits": [
                (c.concept_id, c.name, *c.limits) for c in self.concepts if c.limits
            ],
        }


def _find_duplicates(ids: Iterable[int]) -> set[int]:
    return {value for value, count in Counter(ids).items() if count > 1}
