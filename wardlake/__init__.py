"""Intensive-care time series on Spark: from raw hospital events to organ-failure scores."""

from wardlake.plans.gold_wide import run_gold
from wardlake.plans.settings import GoldSettings, load_settings
from wardlake.session import create_session
from wardlake.sources.hospital import DatabaseSources, Sources
from wardlake.sources.lake import Lake
from wardlake.sources.selection import Selection

__all__ = [
    "DatabaseSources",
    "GoldSettings",
    "Lake",
    "Selection",
    "Sources",
    "create_session",
    "load_settings",
    "run_gold",
]
