"""SCD1 merge cases on small hand-built tables; all values are made up for the test."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.plans import sales
from strata.plans.silver import merge_into_silver

RUN = "2026-05-01T00:00:00+00:00"
OLD_TS = dt.datetime(2026, 4, 1)
BASE = (200001, 2000, dt.date(2021, 4, 14), "northfield", "12 oak st", 140000.0, 200000.0, 0.7,
        "residential", "single family")
SILVER_DDL = ("serial_number long, list_year long, date_recorded date, town string, address string, "
              "assessed_value double, sale_amount double, sales_ratio double, property_type string, "
              "residential_type string")


def silver_target(spark, rows=(BASE,)):
    return spark.createDataFrame([r + (OLD_TS,) for r in rows], SILVER_DDL + ", process_timestamp timestamp")


def source(spark, rows):
    return spark.createDataFrame(list(rows), SILVER_DDL)


def with_(row, **changes):
    names = [c.strip().split(" ")[0] for c in SILVER_DDL.split(",")]
    d = dict(zip(names, row))
    d.update(changes)
    return tuple(d[n] for n in names)


def merged(spark, src_rows, target_rows=(BASE,)):
    out = merge_into_silver(silver_target(spark, target_rows), source(spark, src_rows), RUN)
    return sorted(out.collect(), key=lambda r: (r.serial_number, r.town or ""))


def test_same_row_keeps_processing_time(spark):
    (row,) = merged(spark, [BASE])
    assert row.process_timestamp == OLD_TS


def test_new_key_is_inserted_and_stamped(spark):
    rows = merged(spark, [with_(BASE, serial_number=200002)])
    assert len(rows) == 2
    assert rows[1].serial_number == 200002 and rows[1].process_timestamp != OLD_TS


def test_no_source_rows_keeps_target(spark):
    rows = merged(spark, [])
    assert len(rows) == 1 and rows[0].process_timestamp == OLD_TS


def test_residential_type_change_is_applied(spark):
    (row,) = merged(spark, [with_(BASE, residential_type="condo")])
    assert row.residential_type == "condo" and row.process_timestamp != OLD_TS


def test_change_to_null_is_seen(spark):
    (row,) = merged(spark, [with_(BASE, address=None)])
    assert row.address is None


def test_duplicate_source_keys_are_refused(spark):
    import pytest
    with pytest.raises(Exception):
        merged(spark, [BASE, with_(BASE, town="elsewhere")])


def test_target_rows_sharing_a_key_are_each_updated(spark):
    rows = merged(spark, [with_(BASE, sale_amount=280000.0)],
                  target_rows=(BASE, with_(BASE, town="other")))
    assert len(rows) == 2 and all(r.sale_amount == 280000.0 for r in rows)


def _fact(spark, rows):
    return spark.createDataFrame(list(rows), ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in sales.FACT_SCHEMA.fields))


FACT_BASE = (1, 200001, 2000, dt.date(2021, 4, 14), "northfield", "12 oak st", 7, 140000.0, 200000.0, 0.7)


def _text(row):
    return tuple(str(x) for x in row)


values = st.tuples(st.integers(1, 6), st.sampled_from(["a", "b", None]), st.sampled_from([1.0, 2.0, None]))


@settings(max_examples=15, deadline=None)
@given(target=st.lists(values, max_size=6), src=st.lists(values, max_size=6, unique_by=lambda v: v[0]))
def test_merging_twice_equals_merging_once(spark, target, src):
    def rows(vals):
        return [with_(BASE, serial_number=k, town=t, sale_amount=s) for k, t, s in vals]
    once = merge_into_silver(silver_target(spark, rows(target)), source(spark, rows(src)), RUN)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = merge_into_silver(once, source(spark, rows(src)), RUN)
    assert sorted(once.collect(), key=_text) == sorted(twice.collect(), key=_text)
    assert once.count() == len(target) + len({k for k, _, _ in src} - {k for k, _, _ in target})
