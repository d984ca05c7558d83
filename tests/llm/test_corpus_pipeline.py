"""The stages on documents whose ids are null or repeated."""

import random

import pytest

import corpus_pipeline


def prose(seed):
    """Invented text for the tests, in lines of ten words."""
    chance = random.Random(seed)
    words = ["".join(chance.choices("abcdefghilmnoprstu", k=chance.randint(2, 8))) for _ in range(300)]
    return "\n".join(" ".join(chance.choices(words, k=10)) for _ in range(30))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("corpus"))
    rows = [(None, prose(1)), *[(None, prose(2))] * 3, *[(7, prose(3))] * 4, (8, prose(4)), (8, prose(5)), (9, prose(1))]
    spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).write.parquet(f"{place}/documents.parquet")
    items = [(1, prose(1)[200:400]), (2, prose(5)[300:500])]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{place}/benchmark.parquet")
    return place


def left(docs):
    return sorted((row.doc_id or 0, row.text) for row in docs.collect())


def test_each_stage_decides_by_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    once = [prose(seed) for seed in (1, 2, 3, 4, 5)]
    assert sorted(text for _, text in left(corpus_pipeline.drop_repeated_lines(spark, docs, folder))) == sorted(once)
    assert sorted(text for _, text in left(corpus_pipeline.drop_near_duplicates(spark, docs, folder))) == sorted(once)
    clean = sorted([*[(0, prose(2))] * 3, *[(7, prose(3))] * 4, (8, prose(4))])
    assert left(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)) == clean


def test_every_remaining_document_is_packed_once(spark, folder):
    packed = corpus_pipeline.run(spark, folder).where("start = 0").collect()
    assert sorted(row.doc_id or 0 for row in packed) == [0, 7, 8]


def test_columns_of_any_name_and_type_change_nothing(spark, folder, tmp_path):
    """Names that the operators use themselves, a null ``row_number``, and types that Python holds differently."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["n_words", "kept", "row_key", "n_lines", "gone", "id", "doc", "component_id", "carried_0", "n_hit"]
    docs.selectExpr(
        "*", *(f"length(text) AS {name}" for name in names), "CAST(NULL AS BIGINT) AS row_number",
        "TIMESTAMP'2026-01-02 03:04:05.678901' AS at", "CAST(1.5 AS FLOAT) AS part", "array(DATE'2026-01-02') AS days",
        "CAST(length(text) AS DECIMAL(10, 2)) AS price",
    ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = lambda place: sorted((row.doc_id or 0, row.start, row.ids_crc32) for row in corpus_pipeline.run(spark, place).collect())
    assert pieces(str(tmp_path)) == pieces(folder)
    wide = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, wide, str(tmp_path))
        assert left.dtypes[: len(wide.dtypes)] == wide.dtypes and len(left.columns) == len(wide.columns) + 1
        assert left.select("at", "part", "days").distinct().count() == 1 and left.where("price <> n_words").count() == 0


def test_no_documents_and_no_text(spark, folder):
    empty = spark.createDataFrame([], "doc_id bigint, text string, n_chars int")
    silent = spark.createDataFrame([(1, None, None), (1, None, None), (2, "", 0)], empty.schema)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
        if name not in ("quality rules", "packing"):
            assert stage(spark, silent, folder).count() == 3
    assert corpus_pipeline.drop_low_quality(spark, silent, folder).count() == 0
