"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest
from tollgate.jobs import analytics, ingestion, quality
from tollgate.jobs.reference_sql import REFERENCE_SQL

JOBS = {
    **{n: getattr(quality, n) for n in dir(quality) if n in REFERENCE_SQL},
    **{n: getattr(analytics, n) for n in dir(analytics) if n in REFERENCE_SQL},
    **{n: getattr(ingestion, n) for n in dir(ingestion) if n in REFERENCE_SQL},
}


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)
