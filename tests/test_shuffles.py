"""Whole feeds are shuffled as rarely as possible.  The rows are made up for the tests."""

from __future__ import annotations

import datetime
from touchline.operators import ingest

DAY = datetime.date(2030, 8, 1)
ROW = (DAY, "Alpha", None, "Ada", "Forward", 3, 0, 1, 0, 0.0, 0.0)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_batch_of_several_days_is_read_once(spark):
    later = DAY + datetime.timedelta(days=7)
    rows = spark.createDataFrame([("Ada", DAY, 1), ("Ada", DAY, 2), ("Ada", later, 3), ("Bo", later, 4), (None, DAY, 5), (None, later, 6)],
                                 "name string, day date, n int")
    stored = spark.createDataFrame([("Bo",), (None,)], "name string")
    fresh = ingest.insert_unseen_days(rows, stored, ["name"], "day")
    assert sorted(r.n for r in fresh.collect()) == [1, 2, 5, 6]
    assert plan_of(fresh).split("== Initial Plan ==")[0].count("Scan ExistingRDD") == 2
