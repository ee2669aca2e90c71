"""Texts and files at the edge of what the parsers and readers accept."""

from pyspark.sql import functions as F

from strata.functions.parse import parse_date_prefix, parse_decimal, parse_whole_number
from strata.functions.text import clean_text, normalize_key, normalize_key_column
from strata.plans.catalog import open_store, read_table
from strata.session import scratch_folder
from strata.streaming.source import stream_table


def test_a_final_line_break_is_no_part_of_a_value(spark):
    df = spark.createDataFrame([("12\n", "1.5\n", "2020-1-2\n", "a b ")], "i string, d string, t string, c string")
    row = df.select(parse_whole_number("i"), parse_decimal("d"), parse_date_prefix("t"), clean_text("c")).first()
    assert tuple(row) == (None, None, None, "a b")


def test_keys_lose_unicode_white_space_at_their_ends(spark):
    keys = [" Sale Amount\xa0", " town\n", "　:@zone"]
    got = [r[0] for r in spark.createDataFrame([(k,) for k in keys], "k string").select(normalize_key_column("k")).collect()]
    assert got == [normalize_key(k) for k in keys] == ["sale_amount", "town", "_zone"]


def test_columns_of_newer_files_are_read(spark):
    folder = scratch_folder(spark, "mixed")
    spark.range(3).select(F.col("id").cast("string").alias("a")).write.parquet(f"{folder}/bronze_sales.parquet")
    wide = spark.range(2).select(F.lit("x").alias("a"), F.lit("y").alias("b"))
    wide.write.mode("append").parquet(f"{folder}/bronze_sales.parquet")
    assert read_table(spark, folder, "bronze_sales").where("b = 'y'").count() == 2
    assert open_store(spark, folder, "mixed-store", ["bronze_sales"]).read("bronze_sales").where("b = 'y'").count() == 2
    assert stream_table(spark, f"{folder}/bronze_sales.parquet").columns == ["a", "b"]
