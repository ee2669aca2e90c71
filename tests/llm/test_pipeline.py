"""The stages of the corpus pipeline on a few documents made up for these tests."""

import pytest

import corpus_pipeline as pipeline
from strata.session import scratch_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, id long, of string, doc string"
PROSE = [f"the {a} runs past the {b} and the {c} waits for the early train to the coast where {a} and {b} meet again {i} times"
         for i, (a, b, c) in enumerate((x, y, z) for x in ("river", "dog", "road") for y in ("mill", "barn", "church", "yard") for z in ("child", "baker"))]


@pytest.fixture(scope="module")
def tables(spark):
    texts = PROSE + [PROSE[0], PROSE[0].replace(" ", "  "), PROSE[1] + " .", None, "", "you vile wretched filth " * 6]
    rows = [(i, t, "en", ["web", "books", None][i % 3], 0, "x", 7, None, "d") for i, t in enumerate(texts)]
    folder = scratch_folder(spark, "pipeline")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("filth" in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_keeps_columns_and_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, n = docs.columns, len(PROSE)
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stored(stage(spark, docs, tables), name)
        assert docs.columns == columns
        kept[name] = sorted(r.doc_id for r in docs.collect())
    assert set(range(1, n)) <= set(kept["toxicity"])
    assert n not in kept["exact_dedup"] and n + 1 not in kept["exact_dedup"] and 0 in kept["exact_dedup"]
    assert set(kept["near_dedup"]) <= set(kept["exact_dedup"])
    assert set(kept["mixing"]) <= set(kept["near_dedup"]) and max(kept["mixing"].count(i) for i in kept["mixing"]) <= 2
    packed = pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.count() == len(kept["mixing"])


def test_empty_tables_pass_every_stage(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
