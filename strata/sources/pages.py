"""Raw JSON pages of a paged API, as fetched and stored one row per delivery.

A page row carries ``endpoint``, ``fetched_at`` (one value per fetch run),
``page_offset``, ``page_limit``, ``http_status``, ``received_at`` and the raw
``body``. These functions decide which deliveries are readable, which runs are
complete, which delivery of each offset counts, and turn bodies into record
rows. Bodies are parsed by Spark's JSON reader inside the JVM, once per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import normalize_key, normalize_key_column

RUN = ["endpoint", "fetched_at"]
PAGE = RUN + ["page_offset"]
RECORDS_TYPE = "array<map<string,string>>"
ANY_ARRAY_TYPE = "array<string>"
# Strict JSON: no single quotes and no NaN or Infinity tokens.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OPENS_ARRAY = r"^\s*\["
_OPENS_OBJECT = r"^\s*\{"
_EMPTY_ARRAY = r"^\s*\[\s*\]\s*$"


class KeyClashError(ValueError):
    """Two distinct record keys normalise to the same column name."""


def ok_status() -> Column:
    return F.col("http_status") == 200


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _whole_json(body: Column, kind: str) -> Column:
    """The body parsed as ``kind``, NULL if anything follows the JSON value.

    Spark's reader stops after the first value, so the body is read as the only
    element of a field with another field behind it.
    """
    framed = F.from_json(F.concat(F.lit('{"value":['), body, F.lit('],"end":1}')), f"value array<{kind}>, end int", JSON_OPTIONS)
    return _named(framed, lambda f: F.when((f["end"] == 1) & (F.size(f["value"]) == 1), f["value"][0]))


def parsed_records(body: Column | str = "body") -> Column:
    """The body as an array of records (key -> JSON text), NULL unless it is a JSON
    array whose every element is an object.

    A number, boolean or nested value becomes its JSON text; a JSON null is NULL.
    """
    b = F.col(body) if isinstance(body, str) else body
    recs = _whole_json(b, RECORDS_TYPE)
    # A bare object would be read as an array of one; require the bracket.
    recs = F.when(b.rlike(_OPENS_ARRAY), recs)
    return _named(recs, lambda rs: F.when(~F.exists(rs, lambda r: r.isNull()), rs))


def array_length(body: Column | str = "body") -> Column:
    """Number of elements when the body is any JSON array, else NULL."""
    b = F.col(body) if isinstance(body, str) else body
    parsed = F.when(b.rlike(_OPENS_ARRAY), _whole_json(b, ANY_ARRAY_TYPE))
    # size() of NULL is -1 when ANSI mode is off, so test for NULL first.
    return _named(parsed, lambda values: F.when(values.isNotNull(), F.size(values)))


def array_records(body: Column | str = "body") -> Column:
    """Any JSON array as an array of records, with NULL for each element that is no object; else NULL."""
    b = F.col(body) if isinstance(body, str) else body
    # Few bodies hold anything but objects, so the second way to read them is seldom taken.
    values = F.when(b.rlike(_OPENS_ARRAY), _whole_json(b, ANY_ARRAY_TYPE))
    return F.coalesce(parsed_records(b), F.transform(values, lambda v: F.when(
        v.rlike(_OPENS_OBJECT), F.from_json(v, "map<string,string>", JSON_OPTIONS))))


def _computed_once(value: Column) -> Column:
    """``value`` as a column that the optimizer cannot copy into each later filter and projection that names it."""
    return F.explode_outer(F.array(value))


def with_records(pages: DataFrame) -> DataFrame:
    """Page rows with ``records``: parsed for status-200 rows whose body is a record array.

    Frames that already carry ``records`` are returned as they are, so callers can
    parse once, persist, and hand the parsed frame to every step.
    """
    if "records" in pages.columns:
        return pages
    return pages.withColumn("records", _computed_once(F.when(ok_status(), parsed_records("body"))))


def with_array_records(pages: DataFrame) -> DataFrame:
    """Page rows with ``records`` for every status-200 row whose body is a JSON array, as ``array_records`` reads it."""
    return pages.withColumn("records", _computed_once(F.when(ok_status(), array_records("body"))))


def parse_once(pages: DataFrame) -> DataFrame:
    """Parsed pages kept on executors (memory, spilling to disk) for several passes.

    JSON parsing is the costly step of every page job; persisting keeps lineage,
    so a lost executor's blocks are recomputed rather than lost.
    """
    return with_records(pages).persist(StorageLevel.MEMORY_AND_DISK)


def with_array_length(pages: DataFrame) -> DataFrame:
    """Page rows with ``n_elements``: array length of status-200 bodies that are JSON arrays."""
    return pages.withColumn("n_elements", _computed_once(F.when(ok_status(), array_length("body"))))


def is_empty_page() -> Column:
    """Whether a body is the empty array that ends a run."""
    return F.coalesce(F.col("body").rlike(_EMPTY_ARRAY), F.lit(False))


def complete_runs(pages: DataFrame) -> DataFrame:
    """Fetch runs that reached their end: one row per complete (endpoint, fetched_at).

    A run is complete when some offset has a status-200 page with body ``[]`` and
    every smaller multiple of ``page_limit`` from 0 has a status-200 page. Only
    slim columns are read; no body is parsed.
    """
    ok = pages.where(ok_status()).select(
        *RUN, "page_offset", "page_limit",
        is_empty_page().alias("is_empty"))
    ends = ok.where("is_empty").groupBy(*RUN).agg(
        F.min(F.struct("page_offset", "page_limit")).alias("_end"))
    ends = ends.select(*RUN, F.col("_end.page_offset").alias("end_offset"),
                       F.col("_end.page_limit").alias("limit")).where(F.col("limit") > 0)
    # One row per fetch run: adaptive execution sees its real size and broadcasts it.
    covered = (ok.join(ends, RUN)
               .where((F.col("page_offset") >= 0) & (F.col("page_offset") < F.col("end_offset"))
                      & (F.col("page_offset") % F.col("limit") == 0))
               .groupBy(*RUN).agg(F.count_distinct("page_offset").alias("covered")))
    needed = F.ceil(F.col("end_offset") / F.col("limit"))
    return (ends.join(covered, RUN, "left")
            .where(F.coalesce("covered", F.lit(0)) == needed)
            .select(*RUN, "end_offset", "limit"))


def last_delivery(pages: DataFrame, usable: Column) -> DataFrame:
    """Per (endpoint, fetched_at, page_offset), the ``usable`` row received last.

    Identical redeliveries collapse to one; ties on arrival time are settled by
    record count and a body hash so that the choice is repeatable. The raw body
    is hashed and dropped before rows are shuffled by page, so only the parsed
    records travel. Returns the page columns, status, arrival time and records.
    """
    slim = pages.where(usable).select(
        *PAGE, "page_limit", "http_status", "received_at", "records",
        F.xxhash64("body").alias("_body_hash"))
    order = [F.col("received_at").desc_nulls_last(), F.size("records").desc_nulls_last(),
             F.col("_body_hash").desc()]
    w = Window.partitionBy(*PAGE).orderBy(*order)
    return (slim.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).drop("_pick", "_body_hash"))


def landable_pages(pages: DataFrame) -> DataFrame:
    """For complete runs only: per offset the last-received status-200 record array."""
    runs = complete_runs(pages).select(*RUN)
    parsed = with_records(pages).join(runs, RUN, "left_semi")
    return last_delivery(parsed, ok_status() & F.col("records").isNotNull())


def explode_records(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record: ``keep`` columns of the page plus the record map ``rec``."""
    return pages.select(*keep, F.explode("records").alias("rec"))


def with_normalised_keys(records: DataFrame) -> DataFrame:
    """Record maps keyed by normalised column names, computed on the executors.

    Lets a job read known fields without first listing every key. Two keys that
    normalise alike make the map invalid and fail the job, as a landing would.
    """
    return records.withColumn("rec", F.transform_keys("rec", lambda k, v: normalize_key_column(k)))


def discover_keys(records: DataFrame) -> list[str]:
    """Distinct record keys. Only the key set, bounded by the schema, reaches the driver."""
    keys = records.select(F.explode(F.map_keys("rec")).alias("k")).distinct()
    return [r.k for r in keys.collect()]


def order_keys(keys: list[str], preferred: list[str]) -> list[str]:
    """``preferred`` names first, in their order, then the rest sorted."""
    pos = {k: i for i, k in enumerate(preferred)}
    return sorted(keys, key=lambda k: (pos.get(k, len(pos)), k))


def normalised_names(keys: list[str]) -> dict[str, str]:
    """Raw key -> column name; raises naming both keys when two normalise alike."""
    seen: dict[str, str] = {}
    out = {}
    for k in sorted(keys):
        name = normalize_key(k)
        if name in seen:
            raise KeyClashError(f"record keys {seen[name]!r} and {k!r} both normalise to {name!r}")
        seen[name] = k
        out[k] = name
    return out


# Texts a pandas-based loader writes for a missing key and for a JSON null.
MISSING_TEXT = "nan"
NULL_TEXT = "None"


def records_as_columns(records: DataFrame, keep: list[str], columns: dict[str, str],
                       order: list[str], stand_in_tokens: bool = False) -> DataFrame:
    """Project record maps to one text column per raw key, named by ``columns``.

    ``order`` lists the output column names; a name no raw key maps to is NULL.
    With ``stand_in_tokens`` a missing key reads ``nan`` and a JSON null ``None``,
    as rows landed by a pandas ``astype(str)`` loader do, so new rows line up with
    such older bronze rows.
    """
    by_name = {name: raw for raw, name in columns.items()}

    def value(n: str) -> Column:
        if n not in by_name:
            return F.lit(MISSING_TEXT if stand_in_tokens else None).cast("string")
        v = F.col("rec")[by_name[n]]
        if not stand_in_tokens:
            return v
        return (F.when(~F.map_contains_key("rec", by_name[n]), F.lit(MISSING_TEXT))
                .when(v.isNull(), F.lit(NULL_TEXT)).otherwise(v))

    return records.select(*keep, *[value(n).alias(n) for n in order])


def quarantine(pages: DataFrame) -> DataFrame:
    """Deliveries that cannot be landed, with the reason and the body size."""
    parsed = with_records(pages)
    reason = (F.when(F.col("http_status").isNull() | ~ok_status(), F.lit("http_error"))
              .when(F.col("body").isNull(), F.lit("no_body"))
              .when(F.col("records").isNull(), F.lit("bad_json")))
    return parsed.select(
        "endpoint", "fetched_at", "page_offset", "http_status", "received_at",
        reason.alias("reason"), F.length("body").cast("long").alias("body_chars")
    ).where(F.col("reason").isNotNull())
