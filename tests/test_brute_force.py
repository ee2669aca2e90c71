"""Jobs without reference SQL, checked against plain-Python or DuckDB versions."""

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.functions.text import normalize_key
from strata.plans import ingest, refresh, sales, silver
from strata.plans.catalog import read_table, table_path
from tests.sql_harness import norm_rows, run_sql

RUN = "2027-01-01T06:00:00+00:00"


def page_rows(spark, d):
    return [r.asDict() for r in read_table(spark, d, "api_pages").collect()]


def record_array(body):
    try:
        v = json.loads(body)
    except (TypeError, ValueError):
        return None
    if isinstance(v, list) and all(isinstance(x, dict) for x in v):
        return v
    return None


def python_landing(pages):
    """Complete runs only; per offset the last-received status-200 record array."""
    runs = defaultdict(list)
    for p in pages:
        runs[(p["endpoint"], p["fetched_at"])].append(p)
    out = []
    for rows in runs.values():
        ok = [p for p in rows if p["http_status"] == 200]
        empties = [p for p in ok if p["body"] is not None and p["body"].strip().replace(" ", "") == "[]"]
        if not empties:
            continue
        end = min(p["page_offset"] for p in empties)
        limit = [p for p in empties if p["page_offset"] == end][0]["page_limit"]
        seen = {p["page_offset"] for p in ok if 0 <= p["page_offset"] < end and p["page_offset"] % limit == 0}
        if len(seen) != math.ceil(end / limit):
            continue
        by_offset = defaultdict(list)
        for p in ok:
            recs = record_array(p["body"])
            if recs is not None:
                by_offset[p["page_offset"]].append((p["received_at"], recs))
        for deliveries in by_offset.values():
            out.extend(max(deliveries, key=lambda x: x[0])[1])
    return out


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_matches_plain_python(spark, data_root, folder):
    d = str(data_root / folder)
    records = python_landing(page_rows(spark, d))
    cols = sales.RECORD_FIELDS
    want = Counter(tuple(as_text(r.get(k)) for k in cols) for r in records)
    got_df = ingest.land_api_pages(spark, d, RUN)
    got = Counter()
    for r in got_df.collect():
        vals = []
        for k in cols:
            v = r[k]
            if k == "geo_coordinates" and v is not None:
                v = json.dumps(json.loads(v), separators=(",", ":"))
            vals.append(v)
        got[tuple(vals)] += 1
    assert got == want
    assert {r[0] for r in got_df.select("ingestion_timestamp").distinct().collect()} <= {RUN}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_report_matches_plain_python(spark, data_root, folder):
    d = str(data_root / folder)
    counts = Counter()
    for p in page_rows(spark, d):
        if p["http_status"] == 200:
            for rec in record_array(p["body"]) or []:
                counts.update(rec.keys())
    names = Counter(normalize_key(k) for k in counts)
    want = {(k, normalize_key(k), names[normalize_key(k)] > 1, n) for k, n in counts.items()}
    got = {tuple(r) for r in ingest.normalize_column_names(spark, d).collect()}
    assert got == want


def test_literal_silver_merge_matches_sql(spark, data_root):
    d = str(data_root / "sf0.01")
    changed = ("(b._s IS NOT NULL AND (" + " OR ".join(
        f"coalesce(a.{c} <> b.{c}, false)" for c in sales.SILVER_TRACKED) + "))")
    upd = ", ".join(f"CASE WHEN {changed} THEN b.{c} ELSE a.{c} END AS {c}"
                    for c in sales.SILVER_UPDATED_LITERAL)
    key_eq = " AND ".join(f"a.{k} = b.{k}" for k in sales.MERGE_KEY)
    sql = f"""
    WITH l AS (SELECT *, true AS _s FROM ({sales.LATEST_SQL}) x)
    SELECT a.serial_number, a.list_year, a.date_recorded, {upd}, a.residential_type,
      timezone('UTC', a.process_timestamp) AS process_timestamp
    FROM silver_sales a LEFT JOIN l b ON {key_eq}
    UNION ALL
    SELECT serial_number, list_year, date_recorded, town, address, assessed_value, sale_amount, sales_ratio,
      property_type, residential_type, CAST(NULL AS TIMESTAMP)
    FROM ({sales.KEPT_SQL}) b WHERE NOT EXISTS (SELECT 1 FROM silver_sales a WHERE {key_eq})
    """
    got = norm_rows(silver.scd1_merge_silver_literal(spark, d).select(*sales.SILVER_COLUMNS).collect())
    want = norm_rows(run_sql(d, sql))
    assert got == want


def test_full_refresh_silver_is_latest_of_enlarged_bronze(spark, sf_mid):
    got = refresh.full_refresh_silver(spark, sf_mid, RUN)
    bronze = read_table(spark, sf_mid, "bronze_sales")
    landed = ingest.landed_rows(read_table(spark, sf_mid, "api_pages"), RUN, bronze.columns)
    want = (sales.latest_sales(bronze.unionByName(landed, allowMissingColumns=True))
            .withColumn("process_timestamp", sales.time_literal(RUN)).select(*sales.SILVER_COLUMNS))
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_pending_changes_match_sql_over_landed_rows(spark, data_root, tmp_path):
    d = str(data_root / "sf0.01")
    landed = ingest.landed_rows(read_table(spark, d, "api_pages"), "", keep=["fetched_at"])
    out = str(tmp_path / "landed.parquet")
    landed.toPandas().to_parquet(out)
    key_eq = " AND ".join(f"a.{k} = b.{k}" for k in sales.MERGE_KEY)
    any_diff = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in sales.SILVER_TRACKED)
    kept = sales.KEPT_SQL.replace("FROM bronze_sales", f"FROM read_parquet('{out}')").replace(
        "ingestion_timestamp, run_date", "ingestion_timestamp, run_date, fetched_at")
    parsed_cols = "SELECT *,"
    assert parsed_cols in kept
    sql = f"""
    WITH k AS ({kept}),
    src AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY serial_number, list_year, date_recorded
              ORDER BY fetched_at DESC, town ASC NULLS FIRST, address ASC NULLS FIRST, assessed_value ASC NULLS FIRST,
              sale_amount ASC NULLS FIRST, sales_ratio ASC NULLS FIRST, property_type ASC NULLS FIRST,
              residential_type ASC NULLS FIRST) rn FROM k) WHERE rn = 1),
    j AS (SELECT coalesce(a.serial_number, b.serial_number) s, coalesce(a.list_year, b.list_year) y,
            coalesce(a.date_recorded, b.date_recorded) dr, a._t IS NOT NULL in_t, b._s IS NOT NULL in_s,
            a._t IS NOT NULL AND b._s IS NOT NULL AND ({any_diff}) diff
          FROM (SELECT *, true _t FROM silver_sales) a FULL OUTER JOIN (SELECT *, true _s FROM src) b ON {key_eq}),
    per AS (SELECT s, y, dr, bool_or(in_t) in_t, bool_or(in_s) in_s, bool_or(diff) diff FROM j GROUP BY ALL)
    SELECT CASE WHEN NOT in_t THEN 'new' WHEN NOT in_s THEN 'target_only' WHEN diff THEN 'changed'
                ELSE 'unchanged' END AS status, count(*) AS keys FROM per GROUP BY 1
    """
    want = {r[0]: r[1] for r in run_sql(d, sql)}
    got = {r.status: r.keys for r in ingest.pending_page_changes(spark, d).collect() if r.keys}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_page_counts_match_plain_python(spark, data_root, folder):
    d = str(data_root / folder)
    pages = page_rows(spark, d)
    runs = defaultdict(list)
    for p in pages:
        runs[(p["endpoint"], p["fetched_at"])].append(p)
    want = set()
    for run, rows in runs.items():
        landed = python_landing(rows)
        if not landed and not any(p["body"] and p["body"].strip() == "[]" for p in rows):
            continue
        per_offset = {}
        for p in rows:
            recs = record_array(p["body"]) if p["http_status"] == 200 else None
            if recs is not None and (p["page_offset"] not in per_offset
                                     or p["received_at"] > per_offset[p["page_offset"]][0]):
                per_offset[p["page_offset"]] = (p["received_at"], len(recs))
        if sum(n for _, n in per_offset.values()) != len(landed):
            continue  # an incomplete run lands nothing and is not counted
        total = 0
        for off in sorted(per_offset):
            total += per_offset[off][1]
            want.add((run[0], run[1], off, per_offset[off][1], total))
    got = {tuple(r) for r in ingest.landing_page_counts(spark, d).collect()}
    assert got == want
