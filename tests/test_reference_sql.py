"""Every job with a reference query gives the same rows as DuckDB does.

The reference queries state the results in SQL, independently of the
Spark code; they run over the same Parquet tables.
"""

from __future__ import annotations

import pytest

from gradeworks.plans import notification_queries as N
from gradeworks.plans import reference_sql
from gradeworks.plans import service_queries as S
from gradeworks.plans import warehouse_queries as W
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

JOBS = {}
for module in (W, S, N):
    for name in dir(module):
        if name.endswith("_job"):
            JOBS[name[:-4]] = getattr(module, name)

# Columns that hold the run's clock are not compared.
CLOCK_COLUMNS = {"gold_updated_at"}


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    base = f"{data_root}/{scale}"
    df = JOBS[name](spark, base)
    columns = [c for c in df.columns if c not in CLOCK_COLUMNS]
    got = rows_of_spark(df, columns)
    want = rows_of_duck(duck(base), reference_sql.ALL[name], columns)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (len(got), len(want), only_spark, only_sql)
