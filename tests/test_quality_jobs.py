"""Quality and overview jobs against their SQL statements."""

import pytest

from starloom.jobs import quality
from starloom.plans import sql
from tests.compare import assert_same_rows

QUALITY_JOBS = [
    "check_not_empty", "check_not_null", "check_unique_keys", "check_orphan_keys",
    "check_type_violations", "table_row_counts", "table_preview", "music_star_integrity",
]


@pytest.mark.parametrize("name", QUALITY_JOBS)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_job_matches_sql(spark, name, which, request):
    data_dir = request.getfixturevalue(which)
    df = getattr(quality, name)(spark, data_dir)
    assert_same_rows(df, sql.load(name), data_dir)
