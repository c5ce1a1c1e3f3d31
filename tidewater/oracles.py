"""Reference SQL (DuckDB dialect) collected from the report modules.

Report modules keep a report's SQL beside its code as a module constant named
``<REPORT_NAME>_SQL``; the statement runs over views named after the raw tables.
"""

from __future__ import annotations

from importlib import import_module

_MODULES = ("operators.subscriptions", "operators.landing_audit", "operators.reviews",
            "operators.review_overlap", "operators.rating_shifts",
            "operators.processing_delay", "operators.topics", "operators.event_profiles", "operators.consumers", "operators.catalog",
            "plans.medallion", "plans.catalog_loads", "streaming.topics",
            "streaming.enrichment", "streaming.sessions")


def oracle_queries() -> dict[str, str]:
    found: dict[str, str] = {}
    for name in _MODULES:
        module = import_module(f"tidewater.{name}")
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and isinstance(value, str) and not attr.startswith("_"):
                found[attr[:-4].lower()] = value
    return found
