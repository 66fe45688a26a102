"""End-to-end tests for the corpus pipeline on injected defects, edge-case rows and an empty table."""

import random
from collections import Counter

import corpus_pipeline
from holdfast.llm.scratch import materialize_table
from holdfast.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, prose


def write_tables(spark, data_dir, rows, labels) -> str:
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_local_table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_the_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    clean = [
        (
            i,
            prose(rng, rng.randint(90, 130)),
            "en",
            ["books", "web", "web", None][i % 4],
        )
        for i in range(60)
    ]
    # Deliberately corrupted texts, plus rows with null text.
    uppercase_texts = [prose(rng, 110).upper().replace(" ", "!! ") for _ in range(20)]
    low_quality = [
        (100 + i, text, None, "web")
        for i, text in enumerate(uppercase_texts + [None] * 20)
    ]
    duplicates = [
        clean[0],
        (200, clean[1][1], "en", "web"),
        (None, clean[2][1], None, None),
    ]
    near_duplicates = [
        (300, f"{clean[3][1]} th", "en", "web"),
        (301, f"ea {clean[3][1]}", "en", "books"),
    ]
    labels = [(row[0], int(row in clean)) for row in clean + low_quality]
    data_dir = write_tables(
        spark, tmp_path, clean + low_quality + duplicates + near_duplicates, labels
    )

    tables = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialize_table(stage(spark, tables[-1], data_dir), name))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    quality_filtered, exact_deduped, near_deduped, mixed, encoded = (
        table.collect() for table in tables[1:]
    )

    def count_ids(rows) -> Counter:
        return Counter(row[0] for row in rows)

    assert count_ids(quality_filtered) == count_ids(
        clean + duplicates + near_duplicates
    )
    assert count_ids(exact_deduped) == count_ids(clean + near_duplicates) - Counter(
        [1]
    ) + Counter([200])
    assert count_ids(near_deduped) == count_ids(exact_deduped) - count_ids(
        near_duplicates
    )
    n_words = sum(len(brute_force.words(row.text)) for row in near_deduped)
    for source, weight in (("books", 1), ("web", 2), (None, 3)):
        n_source_words = sum(
            len(brute_force.words(row.text)) for row in mixed if row.source == source
        )
        assert abs(n_source_words - n_words * weight / 6) <= 0.5
    assert count_ids(encoded) == count_ids(mixed) and all(
        row.n_tokens == len(row.ids) > 0 for row in encoded
    )


def test_empty_table_passes_through_every_stage(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert (
        result_df.columns
        == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        and result_df.collect() == []
    )
