"""Settings for the wide gold pipeline, with loaders for YAML and JSON config files."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from typing import Any

from wardlake.concepts import ALIASES, GCS_RANGE
from wardlake.functions.columns import quoted
from wardlake.operators.formulas import Formula
from wardlake.operators.report import UnusableSetting
from wardlake.operators.scores import Component, Score

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stages:
    """Flags that enable each of the five pipeline stages."""

    pivot_data: bool = True
    aggregate_data: bool = True
    impute_missing_values: bool = True
    calculate_derived_parameters: bool = True
    calculate_clinical_scores: bool = True


@dataclass(frozen=True)
class Pivot:
    """Long-to-wide pivot settings. Explicit ``columns`` pin the schema and avoid an extra scan."""

    index_cols: Sequence[str] = ("subject_id", "charttime")
    pivot_col: str = "concept_name"
    value_col: str = "value"
    columns: Sequence[str | int] | None = None


@dataclass(frozen=True)
class Aggregation:
    """Resampling settings: windows of length ``time_window``, shifted later by ``window_offset``."""

    time_window: str = "1H"
    method: str = "mean"
    window_offset: str = "0s"


@dataclass(frozen=True)
class Imputation:
    """Imputation per ``group_by``, with ``cohort_method`` as an optional cohort-wide fallback."""

    method: str = "locf"
    group_by: Sequence[str] = ("subject_id",)
    constant_value: float = 0.0
    cohort_method: str | None = None


@dataclass(frozen=True)
class GoldSettings:
    """Complete configuration for a wide gold run.

    ``input_query`` overrides ``input_table``. If a formula or component cannot be applied, a
    ``strict`` run fails; a non-strict run skips and reports it.
    """

    input_table: str = "silver.standardized_parameters"
    input_query: str | None = None
    output_table: str = "gold.gold_parameters"
    stages: Stages = Stages()
    pivot: Pivot = Pivot()
    aggregation: Aggregation = Aggregation()
    imputation: Imputation = Imputation()
    formulas: Sequence[Formula] = ()
    scores: Sequence[Score] = ()
    strict: bool = False

    @property
    def active_scores(self) -> Sequence[Score]:
        """The configured scores, or an empty tuple if the scoring stage is disabled."""
        return self.scores if self.stages.calculate_clinical_scores else ()


@dataclass(frozen=True)
class ConceptRule:
    """Aggregation and imputation rule for one concept.

    Values strictly outside ``valid_range`` are dropped; ``"limits"`` uses the silver limits. Nulls
    are forward-filled if ``carry`` is set, and any that remain default to ``normal``.
    """

    aggregate: str = "mean"
    valid_range: Sequence[float] | str | None = None
    carry: bool = False
    normal: float | None = None


# Supported missing-value estimates and calculated columns, mapped to the concepts they require.
ESTIMATES = {
    "gcs_total": ("gcs_total", "gcs_eye", "gcs_verbal", "gcs_motor"),
    "pao2": ("pao2", "spo2"),
}
CALCULATIONS = {
    "ventilation": ("vent_mode", "vent_status"),
    "pf_ratio": ("pao2", "fio2"),
    "urine_24h": ("urine",),
    "los_hours": (),
    "sofa_score": (),
}


@dataclass(frozen=True)
class ConceptSettings:
    """Configuration for a gold run with a separate rule for each of the ``concepts``.

    ``estimates`` and ``calculated`` enable entries of ``ESTIMATES`` and ``CALCULATIONS``. The
    output has the concepts in ``columns`` (all by default), followed by the calculated columns.
    """

    concepts: Mapping[str, ConceptRule]
    time_window: str = "1H"
    window_offset: str = "0s"
    estimates: Sequence[str] = ()
    calculated: Sequence[str] = ()
    columns: Sequence[str] | None = None
    output_table: str = "gold.concept_windows"

    def __post_init__(self) -> None:
        for requested, supported in (
            (self.estimates, ESTIMATES),
            (self.calculated, CALCULATIONS),
        ):
            for name in requested:
                if name not in supported:
                    raise UnusableSetting(
                        f"{name} is not one of {', '.join(supported)}"
                    )
                if not set(supported[name]) <= set(self.concepts):
                    raise UnusableSetting(
                        f"{name} needs the concepts {', '.join(supported[name])}"
                    )


_SECTIONS = {"pivot": Pivot, "aggregation": Aggregation, "imputation": Imputation}
_DEFAULT_LAYERS = {"input_table": "silver", "output_table": "gold"}
_PLAIN_KEYS = ("input_query", "strict")

# Defaults by component name; the component's config entry can override them.
_COMPONENT_DEFAULTS = {
    "liver": {"direction": "ascending"},
    "renal": {"direction": "ascending"},
    "cns": {"valid_range": GCS_RANGE},
}


def load_settings(path: str | Path) -> GoldSettings | ConceptSettings:
    """Read settings from a local file."""
    return parse_settings(read_config(path))


def read_config(path: str | Path) -> dict[str, Any]:
    """Read a local ``.json`` or YAML config file. YAML requires PyYAML."""
    text = Path(path).read_text(encoding="utf-8")
    if Path(path).suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError("Reading YAML needs PyYAML; JSON works without") from error
    return yaml.safe_load(text) or {}


def read_bundled_config(name: str) -> dict[str, Any]:
    """Read a config file bundled with the package."""
    file = resources.files(__package__) / "configurations" / f"{name}.json"
    return json.loads(file.read_text(encoding="utf-8"))


def parse_settings(config: Mapping[str, Any]) -> GoldSettings | ConceptSettings:
    """Parse a config mapping into settings. Unknown keys are logged and ignored."""
    if "concepts" in config:
        rules = {
            name: ConceptRule(**_known(rule or {}, ConceptRule.__annotations__))
            for name, rule in config["concepts"].items()
        }
        options = _known({**config, "concepts": rules}, ConceptSettings.__annotations__)
        return ConceptSettings(**options)
    stage_keys = Stages.__annotations__
    list_keys = ("derived_parameters", "clinical_scores")
    config = _known(
        config, [*_DEFAULT_LAYERS, *_PLAIN_KEYS, *_SECTIONS, *stage_keys, *list_keys]
    )
    tables = {
        key: config[key] if "." in config[key] else f"{layer}.{config[key]}"
        for key, layer in _DEFAULT_LAYERS.items()
        if key in config
    }
    sections = {
        key: section_cls(**_known(config.get(key) or {}, section_cls.__annotations__))
        for key, section_cls in _SECTIONS.items()
    }
    return GoldSettings(
        **tables,
        **sections,
        **{key: config[key] for key in _PLAIN_KEYS if key in config},
        stages=Stages(**{key: config[key] for key in stage_keys if key in config}),
        formulas=tuple(map(_parse_formula, config.get("derived_parameters") or ())),
        scores=tuple(map(_parse_score, config.get("clinical_scores") or ())),
    )


def _known(config: Mapping[str, Any], allowed_keys: Iterable[str]) -> dict[str, Any]:
    unknown_keys = sorted(config.keys() - set(allowed_keys))
    if unknown_keys:
        logger.warning("Ignoring the unknown settings %s", ", ".join(unknown_keys))
    return {key: value for key, value in config.items() if key not in unknown_keys}


def _parse_formula(entry: Mapping[str, Any]) -> Formula:
    """Parse a formula, converting ``$["name"]`` and ``$[3004249]`` to quoted column names."""
    expression = re.sub(
        r'\$\[(?:"([^"]*)"|(\d+))\]',
        lambda match: quoted(match[match.lastindex]),
        str(entry["formula"]),
    )
    return Formula(
        entry["name"], expression, tuple(map(str, entry.get("required_columns", ())))
    )


def _parse_score(entry: Mapping[str, Any]) -> Score:
    components = tuple(map(_parse_component, entry.get("components", ())))
    options = {
        "aliases": ALIASES,
        "ignore_empty": True,
        **entry,
        "components": components,
    }
    return Score(**_known(options, Score.__annotations__))


def _parse_component(entry: Mapping[str, Any]) -> Component:
    defaults = {
        "thresholds": (),
        "scores": (),
        **_COMPONENT_DEFAULTS.get(entry["name"], {}),
    }
    return Component(**_known({**defaults, **entry}, Component.__annotations__))
