"""Each job against its reference SQL, on the generated feed and on the feed with odd rows."""

import os

import pytest

from retailstar.plans import jobs, jobs_sql

from compare import assert_same

NAMES = sorted(
    n[: -len("_SQL")].lower() for n in dir(jobs_sql) if n.endswith("_SQL") and n not in ("TYPED_SQL",)
)


def _job(name):
    return getattr(jobs, "build_star_fact" if name == "build_star" else name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.01"
    assert_same(_job(name)(spark, folder), folder, getattr(jobs_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables next to the test data")
    assert_same(_job(name)(spark, folder), folder, getattr(jobs_sql, name.upper() + "_SQL"))
