"""Helpers to build small hand-written inputs."""

from __future__ import annotations

import datetime as dt

from statpanel.sources.responses import RESPONSE_SCHEMA

ENDPOINTS = [
    ("core", "paged", "https://api.example/v3"),
    ("health_obs", "odata", "https://obs.example/odata"),
    ("fiscal", "keyed", "https://fiscal.example/api"),
]


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


def responses(spark, rows):
    """rows: (response_id, dataset, area, code, attempt, status, fetched_at, body)."""
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def endpoints(spark):
    return spark.createDataFrame(ENDPOINTS, "dataset string, style string, base_url string")
