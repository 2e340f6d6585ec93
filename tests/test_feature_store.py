"""A refreshed feature table equals one built anew, and the listed changes are the true differences."""

import os
from datetime import datetime, timezone

import pytest

from paddock.plans import feature_store, jobs
from paddock.plans.reference_sql import reference_sql
from paddock.sources.tables import Tables

from .helpers import LANDING, assert_same_rows, duck

KEY = ["series_id", "season", "round", "driver_id"]


def _at(*day):
    return datetime(*day, tzinfo=timezone.utc)


def _features_until(root, until):
    """The feature table by reference SQL, from the rows that had arrived by then."""
    con = duck(root)
    for name in LANDING:
        if name in feature_store.ARRIVAL:
            con.execute(
                f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet') "
                f"WHERE {feature_store.ARRIVAL[name]}::TIMESTAMP <= TIMESTAMP '{until:%Y-%m-%d %H:%M:%S}'"
            )
    return con.execute(reference_sql("feature_table")).df()


def _same(a, b):
    if a is None or b is None or a != a or b != b:
        return (a is None or a != a) == (b is None or b != b)
    return abs(a - b) <= 1e-9 * max(1, abs(b)) if isinstance(b, float) else a == b


def _differences(old, new):
    was, now = ({tuple(int(r[k]) for k in KEY): r for r in df.astype(object).to_dict("records")} for df in (old, new))
    out = {}
    for key in was.keys() | now.keys():
        if key not in was or key not in now:
            out[key] = ("added" if key in now else "removed", ())
        else:
            columns = tuple(sorted(c for c in now[key] if not _same(was[key][c], now[key][c])))
            if columns:
                out[key] = ("changed", columns)
    return out


@pytest.mark.parametrize("since", [_at(2025, 9, 7), _at(2023, 6, 1)], ids=["late", "early"])
def test_changes_and_refreshed_table(spark, data_dir, tmp_path, since):
    root = os.path.join(data_dir, "sf0.001")
    tables, path = Tables(spark, root), str(tmp_path / "features")
    feature_store.store_features(tables, path, since)
    changes = feature_store.refresh_features(tables, path, since).collect()
    whole = duck(root).execute(reference_sql("feature_table")).df()
    assert {tuple(r[:4]): (r.change, tuple(r.changed_columns)) for r in changes} == _differences(_features_until(root, since), whole)
    assert_same_rows(feature_store.read_features(spark, path).toPandas(), whole)
    # Reports read the refreshed table, and a repeated refresh finds nothing.
    assert_same_rows(
        jobs.null_audit(spark, root, stored=str(tmp_path)).toPandas(), duck(root).execute(reference_sql("null_audit")).df()
    )
    assert feature_store.refresh_features(tables, path, since).isEmpty()


def test_before_and_after_all_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    every = jobs.refresh_features(spark, root, _at(2000, 1, 1))
    assert [r.change for r in every.select("change").distinct().collect()] == ["added"]
    assert every.count() == jobs.feature_table(spark, root).count()
    assert jobs.refresh_features(spark, root, _at(2100, 1, 1)).isEmpty()


def test_drivers_link_series(spark):
    careers = spark.createDataFrame([(1, 10), (2, 10), (2, 11), (3, 11), (4, 12)], "series_id long, driver_id long")
    first = spark.createDataFrame([(1,)], "series_id long")
    reached = feature_store._linked(first, careers)
    assert {r[0] for r in reached.collect()} == {1, 2}
    assert {r[0] for r in feature_store._linked(reached, careers).collect()} == {1, 2, 3}
