"""Property-sales preset: record fields, schemas, business rules and derivations.

Bronze holds every landed record as text; silver holds typed, cleaned rows that
pass the business rules; gold is a property-category dimension and a sales fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

from strata.functions.keys import fingerprint64
from strata.functions.measures import round_half_away
from strata.functions.parse import (parse_date_prefix, parse_decimal, parse_instant,
                                    parse_whole_number, run_date)
from strata.functions.text import clean_text, default_category
from strata.operators.dedup import latest_per_key
from strata.operators.quality import Rule, passes_all
from strata.operators.star import lookup_key

# Record keys served by the source, in bronze column order.
RECORD_FIELDS = [
    "serialnumber", "listyear", "daterecorded", "town", "address", "assessedvalue",
    "saleamount", "salesratio", "propertytype", "residentialtype", "nonusecode",
    "assessorremarks", "opmremarks", "geo_coordinates",
]
INGESTION_STAMP = "ingestion_timestamp"
BRONZE_COLUMNS = RECORD_FIELDS + [INGESTION_STAMP]
# Bronze fields without which no silver row can be built.
REQUIRED_FIELDS = ("serialnumber", "listyear", "daterecorded")

MERGE_KEY = ["serial_number", "list_year", "date_recorded"]
# Silver and the fact are stored one folder per list year. The year is part of
# the merge key, so a sale never moves between partitions and a merge rewrites
# only the years it touches.
PARTITION_COLUMN = "list_year"
TYPE_PAIR = ["property_type", "residential_type"]
# Silver columns compared and overwritten by the silver merge.
SILVER_TRACKED = ["town", "address", "assessed_value", "sale_amount", "sales_ratio",
                  "property_type", "residential_type"]
# Fact columns compared and overwritten by the fact merge; utid follows town.
FACT_TRACKED = ["town", "address", "assessed_value", "sale_amount", "property_id", "sales_ratio"]
# The four fact columns the plain fact merge compares and updates.
FACT_TRACKED_LITERAL = ["town", "address", "assessed_value", "sale_amount"]
# Columns the plain silver merge overwrites: every compared column but residential type.
SILVER_UPDATED_LITERAL = ["town", "address", "assessed_value", "sale_amount", "sales_ratio",
                          "property_type"]

UNSPECIFIED = "unspecified"

# Business bounds of silver, both ends included, tested on unrounded values.
ASSESSED_BOUNDS = (2000, 2250000)
SALE_BOUNDS = (2000, 3050000)
RATIO_BOUNDS = (0, 1.4)
DATE_WINDOW = (dt.date(2001, 1, 1), dt.date(2025, 1, 1))
RULE_NAMES = ["assessed_range", "sale_range", "ratio_range", "date_window", "year_order",
              "serial_number"]

SILVER_SCHEMA = StructType([
    StructField("serial_number", LongType(), False),
    StructField("list_year", LongType(), False),
    StructField("date_recorded", DateType(), False),
    StructField("town", StringType()),
    StructField("address", StringType()),
    StructField("assessed_value", DoubleType()),
    StructField("sale_amount", DoubleType()),
    StructField("sales_ratio", DoubleType()),
    StructField("property_type", StringType()),
    StructField("residential_type", StringType()),
    StructField("process_timestamp", TimestampType()),
])
DIM_SCHEMA = StructType([
    StructField("property_id", LongType(), False),
    StructField("property_type", StringType()),
    StructField("residential_type", StringType()),
])
FACT_SCHEMA = StructType([
    StructField("utid", LongType()),
    StructField("serial_number", LongType(), False),
    StructField("list_year", LongType(), False),
    StructField("date_recorded", DateType(), False),
    StructField("town", StringType()),
    StructField("address", StringType()),
    StructField("property_id", LongType()),
    StructField("assessed_value", DoubleType()),
    StructField("sale_amount", DoubleType()),
    StructField("sales_ratio", DoubleType()),
])
SILVER_REQUIRED = ("serial_number", "list_year", "date_recorded")
DIM_REQUIRED = ("property_id",)
FACT_REQUIRED = ("serial_number", "list_year", "date_recorded")

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
DEDUP_COLUMNS = SILVER_COLUMNS[:-1] + [INGESTION_STAMP]


def time_literal(run_time) -> Column:
    """A run time (datetime, ISO text or None for now) as a timestamp column."""
    if run_time is None:
        return F.current_timestamp()
    if isinstance(run_time, dt.datetime):
        if run_time.tzinfo is None:
            run_time = run_time.replace(tzinfo=dt.timezone.utc)
        run_time = run_time.isoformat()
    return F.lit(str(run_time)).cast("timestamp")


def with_record_fields(bronze: DataFrame) -> DataFrame:
    """Bronze with every record field present; absent optional fields read NULL."""
    missing = [c for c in RECORD_FIELDS if c not in bronze.columns]
    lacking = [c for c in REQUIRED_FIELDS if c in missing]
    if lacking:
        raise ValueError(f"bronze lacks required field(s): {', '.join(lacking)}")
    for c in missing:
        bronze = bronze.withColumn(c, F.lit(None).cast("string"))
    return bronze


# -- typing ------------------------------------------------------------------
def _date() -> Column:
    return parse_date_prefix("daterecorded")


def typed_columns(run_time=None, stamp: bool = True) -> list[Column]:
    """Silver's columns computed from bronze text, in silver order."""
    cols = [
        parse_whole_number("serialnumber").alias("serial_number"),
        parse_whole_number("listyear").alias("list_year"),
        _date().alias("date_recorded"),
        clean_text("town").alias("town"),
        clean_text("address").alias("address"),
        round_half_away(parse_decimal("assessedvalue"), 2).alias("assessed_value"),
        round_half_away(parse_decimal("saleamount"), 2).alias("sale_amount"),
        round_half_away(parse_decimal("salesratio"), 3).alias("sales_ratio"),
        default_category("propertytype", UNSPECIFIED).alias("property_type"),
        default_category("residentialtype", UNSPECIFIED).alias("residential_type"),
    ]
    if stamp:
        cols.append(time_literal(run_time).alias("process_timestamp"))
    return cols


def sales_rules() -> list[Rule]:
    """Silver's rules over bronze text, tested before rounding, in report order."""
    date = _date()
    return [
        Rule("assessed_range", parse_decimal("assessedvalue").between(*ASSESSED_BOUNDS)),
        Rule("sale_range", parse_decimal("saleamount").between(*SALE_BOUNDS)),
        Rule("ratio_range", parse_decimal("salesratio").between(*RATIO_BOUNDS)),
        Rule("date_window", date.between(F.lit(DATE_WINDOW[0]), F.lit(DATE_WINDOW[1]))),
        Rule("year_order", parse_whole_number("listyear") <= F.year(date)),
        Rule("serial_number", parse_whole_number("serialnumber").isNotNull()),
    ]


def type_sales(bronze: DataFrame, run_time=None) -> DataFrame:
    """Every bronze row typed and cleaned as silver stores it, with no filter."""
    return with_record_fields(bronze).select(*typed_columns(run_time))


def valid_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows that pass every silver rule, still as text."""
    return with_record_fields(bronze).where(passes_all(sales_rules()))


def kept_sales(bronze: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Typed rows of bronze that pass every rule, without a processing time.

    ``extra`` adds columns computed from bronze text, such as the ingestion stamp.
    """
    return valid_bronze(bronze).select(*typed_columns(stamp=False), *(extra or []))


def bronze_to_silver_rows(bronze: DataFrame, run_time=None) -> DataFrame:
    """Kept rows in silver's columns; repeats stay."""
    return valid_bronze(bronze).select(*typed_columns(run_time))


# -- deduplication -------------------------------------------------------------
def newest_first(stamp: Column) -> list[Column]:
    """Total order of versions: newest stamp, then smallest values, NULL lowest."""
    return [stamp.desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in SILVER_TRACKED]


def kept_with_stamp(bronze: DataFrame) -> DataFrame:
    """Kept rows in silver's columns (no processing time) plus the ingestion stamp text."""
    return kept_sales(bronze, [F.col(INGESTION_STAMP)])


def latest_of(kept: DataFrame) -> DataFrame:
    """One row per merge key of already kept rows: the newest by ingestion instant."""
    order = newest_first(parse_instant(INGESTION_STAMP)) + [F.col(INGESTION_STAMP).asc_nulls_first()]
    return latest_per_key(kept, MERGE_KEY, order).select(*DEDUP_COLUMNS)


def latest_sales(bronze: DataFrame) -> DataFrame:
    """One kept row per merge key: the newest by ingestion instant, ties by value.

    Filtering comes first, so a newer invalid version never hides an older valid
    one. Output: silver's columns without the processing time, plus the stamp text.
    """
    return latest_of(kept_with_stamp(bronze))


def ingestion_run(c: str = INGESTION_STAMP) -> Column:
    """The run a bronze row belongs to: the date of its ingestion stamp."""
    return run_date(c)


# -- gold ----------------------------------------------------------------------
def property_key(pt: Column | str = "property_type", rt: Column | str = "residential_type") -> Column:
    return fingerprint64(pt, rt)


def sale_key(serial: Column | str = "serial_number", year: Column | str = "list_year",
             town: Column | str = "town") -> Column:
    """utid: from serial number, list year and town; a NULL town is a value of its own."""
    return fingerprint64(serial, year, town)


def fact_ratio(assessed: Column | str = "assessed_value", sale: Column | str = "sale_amount") -> Column:
    """assessed / sale to 3 places; NULL when the sale amount is 0 or NULL."""
    a = F.col(assessed) if isinstance(assessed, str) else assessed
    s = F.col(sale) if isinstance(sale, str) else sale
    return round_half_away(F.when(s != 0, F.try_divide(a, s)), 3)


def fact_rows(silver: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows: silver rows with their category key, row key and recomputed ratio.

    A silver row joins every dimension row with the same pair (exact text, NULL
    matches nothing); unmatched rows are dropped.
    """
    keyed = lookup_key(silver.select(*SILVER_COLUMNS[:-1]), dim, TYPE_PAIR, "property_id")
    return keyed.select(
        sale_key().alias("utid"), "serial_number", "list_year", "date_recorded", "town",
        "address", "property_id", "assessed_value", "sale_amount",
        fact_ratio().alias("sales_ratio"))


def fact_measures(rows: DataFrame) -> DataFrame:
    """The measures a fact row carries, for rows that need no category key."""
    return rows.select("date_recorded", "town", "assessed_value", "sale_amount",
                       fact_ratio().alias("sales_ratio"))


def recorded_year(c: str = "date_recorded") -> Column:
    return F.year(c).cast("long")


# -- reference SQL (DuckDB dialect) ---------------------------------------------------
# The same typing, rules and keys written as SQL over tables registered under
# their names, used by the tests to check the DataFrame jobs independently.


def sql_whole(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def sql_decimal(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


def sql_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(left({x}, 10), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"AND left({x}, 4) <> '0000' THEN CAST(try_strptime(left({x}, 10), '%Y-%m-%d') AS DATE) END")


def sql_clean(x: str) -> str:
    return f"trim(regexp_replace(lower({x}), '[^a-z0-9 ]', '', 'g'))"


def sql_category(x: str) -> str:
    return f"lower(trim(coalesce({x}, '{UNSPECIFIED}')))"


def sql_round(x: str, places: int) -> str:
    """Half away from zero on the value's decimal text, as the DataFrame jobs round."""
    return (f"CAST(coalesce(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), {places}), "
            f"round({x}, {places})) AS DOUBLE)")


def sql_ratio(a: str = "assessed_value", s: str = "sale_amount") -> str:
    return sql_round(f"(CASE WHEN {s} <> 0 THEN {a} / {s} END)", 3)


def sql_key(*parts: str) -> str:
    """The 64-bit key of :func:`strata.functions.keys.fingerprint64` in SQL."""
    enc = " || ".join(
        f"(CASE WHEN {p} IS NULL THEN 'n' ELSE 'v' || CAST(strlen(CAST({p} AS VARCHAR)) AS VARCHAR)"
        f" || ':' || CAST({p} AS VARCHAR) END)" for p in parts)
    u = f"CAST(CAST('0x' || left(md5({enc}), 16) AS UBIGINT) AS HUGEINT)"
    return f"CAST(CASE WHEN {u} >= 9223372036854775808 THEN {u} - 18446744073709551616 ELSE {u} END AS BIGINT)"


def sql_run_date(x: str = "ingestion_timestamp") -> str:
    return sql_date(x)


# Bronze parsed once: typed columns plus the unrounded measures the rules test.
PARSED_BRONZE_SQL = f"""
SELECT *,
  {sql_whole('serialnumber')} AS serial_number,
  {sql_whole('listyear')} AS list_year,
  {sql_date('daterecorded')} AS date_recorded,
  {sql_clean('town')} AS town_clean,
  {sql_clean('address')} AS address_clean,
  {sql_decimal('assessedvalue')} AS assessed_raw,
  {sql_decimal('saleamount')} AS sale_raw,
  {sql_decimal('salesratio')} AS ratio_raw,
  {sql_category('propertytype')} AS property_type,
  {sql_category('residentialtype')} AS residential_type,
  {sql_run_date()} AS run_date
FROM bronze_sales
"""

# The silver rules over parsed bronze, each TRUE when the rule holds.
RULES_SQL = {
    "assessed_range": "coalesce(assessed_raw BETWEEN 2000 AND 2250000, false)",
    "sale_range": "coalesce(sale_raw BETWEEN 2000 AND 3050000, false)",
    "ratio_range": "coalesce(ratio_raw BETWEEN 0 AND 1.4, false)",
    "date_window": "coalesce(date_recorded BETWEEN DATE '2001-01-01' AND DATE '2025-01-01', false)",
    "year_order": "coalesce(list_year <= year(date_recorded), false)",
    "serial_number": "serial_number IS NOT NULL",
}
ALL_RULES_SQL = " AND ".join(RULES_SQL.values())

# Kept bronze rows, typed as silver stores them, with the stamp and run date.
KEPT_SQL = f"""
SELECT serial_number, list_year, date_recorded, town_clean AS town, address_clean AS address,
  {sql_round('assessed_raw', 2)} AS assessed_value, {sql_round('sale_raw', 2)} AS sale_amount,
  {sql_round('ratio_raw', 3)} AS sales_ratio, property_type, residential_type,
  ingestion_timestamp, run_date
FROM ({PARSED_BRONZE_SQL}) p
WHERE {ALL_RULES_SQL}
"""

# One newest kept row per merge key.
LATEST_SQL = f"""
SELECT serial_number, list_year, date_recorded, town, address, assessed_value, sale_amount,
  sales_ratio, property_type, residential_type, ingestion_timestamp
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY serial_number, list_year, date_recorded
    ORDER BY TRY_CAST(ingestion_timestamp AS TIMESTAMPTZ) DESC NULLS LAST,
      town ASC NULLS FIRST, address ASC NULLS FIRST, assessed_value ASC NULLS FIRST,
      sale_amount ASC NULLS FIRST, sales_ratio ASC NULLS FIRST, property_type ASC NULLS FIRST,
      residential_type ASC NULLS FIRST, ingestion_timestamp ASC NULLS FIRST) AS rn
  FROM ({KEPT_SQL}) k
) WHERE rn = 1
"""


def sql_exact_mean(x: str, places: int = 2) -> str:
    """Exact mean of the values' 6-place decimal forms, rounded half away from zero."""
    k = f"sum(CAST(CAST({x} AS DECIMAL(24, 6)) * 1000000 AS HUGEINT))"
    n = f"count({x})"
    return (f"CASE WHEN {n} > 0 THEN CAST(sign({k}) * ((abs({k}) * {2 * 10 ** places} + {n} * 1000000) "
            f"// ({n} * 2000000)) AS DOUBLE) / {10 ** places} END")


def sql_measures(count_name: str) -> str:
    return (f"count(*) AS {count_name}, {sql_exact_mean('assessed_value')} AS avg_assessed_value, "
            f"{sql_exact_mean('sale_amount')} AS avg_sale_amount, "
            f"{sql_exact_mean('sales_ratio')} AS avg_sales_ratio")
