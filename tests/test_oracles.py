"""Jobs compared with independent DuckDB statements of their results, on the sf0.01 tables
and on the odd copy (nulls, repeated rows, repeated keys)."""

import pytest

from gradewise import jobs
from gradewise.operators.catalog_sql import ORACLES

from oracle import duck, rows_of_spark, rows_of_sql

_CONNECTIONS = {}


def connection(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


# Jobs also checked on the odd copy: one per stage of the build and per text rule.
ODD_CHECKS = ["dedup_grades", "survey_rollup", "percentile_tier", "hierarchy_keys",
              "instructor_tiers", "course_tiers", "instructor_global_tier", "format_metrics",
              "course_view", "search_index", "sitemap_urls", "extract_names", "read_roster"]
CASES = [("sf0.01", n) for n in sorted(ORACLES)] + [("odd", n) for n in ODD_CHECKS]


@pytest.mark.parametrize("which,name", CASES)
def test_job_matches_sql(spark, data_root, which, name):
    folder = str(data_root / which)
    df = getattr(jobs, name)(spark, folder)
    cols = df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_sql(connection(folder), ORACLES[name], cols)
    assert len(got) == len(want)
    assert got == want
