"""Test exact deduplication against reference SQL, and the properties of content-defined chunking."""

from pyspark.sql import functions as F

from tests.helpers import assert_same_table, bag, create_df, collect_rows
from tests.llm.corpora import (
    run_reference_sql,
    documents,
    make_edge_case_rows,
    generate_words,
    join_words,
)
from tillhouse.llm import exact_dedup, jobs
from tillhouse.llm.corpus import texts


def get_sql_duplicate_groups(docs):
    return run_reference_sql(jobs.exact_duplicate_groups, docs)


def collect_chunks(spark, *input_texts):
    df = create_df(spark, [(text,) for text in input_texts], "text string")
    return [
        chunks
        for (chunks,) in collect_rows(
            df.select(exact_dedup.split_into_chunks(F.col("text")))
        )
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        jobs.exact_duplicate_groups(spark, sample_dir),
        get_sql_duplicate_groups(jobs.read_table(spark, sample_dir)),
    )


def test_edge_case_rows_and_skewed_group_match_reference_sql(hostile_spark):
    rows = make_edge_case_rows() + [
        (i, "same\ttext" if i % 3 else f"text {i}") for i in range(3000)
    ]
    docs = documents(hostile_spark, rows)
    assert_same_table(
        exact_dedup.find_exact_duplicates(docs).drop("doc_key"),
        get_sql_duplicate_groups(docs),
    )


def test_whitespace_is_collapsed_but_not_trimmed(spark):
    docs = documents(
        spark,
        [
            (4, "a \n\t b"),
            (2, "a b"),
            (1, "a b "),
            (3, "a\xa0b"),
            (5, "A b"),
            (7, None),
            (6, ""),
        ],
    )
    keep_id_by_doc_id = dict(
        collect_rows(
            exact_dedup.find_exact_duplicates(docs).select("doc_id", "keep_id")
        )
    )
    assert keep_id_by_doc_id == {1: 1, 2: 2, 3: 3, 4: 2, 5: 5, 6: 6, 7: 6}


def test_id_size_increases_on_hash_collision(spark):
    docs = documents(spark, [(i, f"text {i % 600}") for i in range(700)])
    assert exact_dedup.find_collision_free_id_size(texts(docs), 1) > 1
    assert_same_table(
        exact_dedup.find_exact_duplicates(docs, id_bytes=1).drop("doc_key"),
        get_sql_duplicate_groups(docs),
    )


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    text = ", ".join(join_words(generate_words(i, 5)) for i in range(2000))
    before, after = collect_chunks(spark, text, "Something new. " + text)
    assert "".join(before) == text and len(before) > 30
    assert before[1:] == after[-len(before) + 1 :]


def test_chunk_size_is_bounded_without_content_defined_boundaries(spark):
    input_texts = ["😀" * 200_000, "ab." * 70_000]
    for text, chunks in zip(input_texts, collect_chunks(spark, *input_texts)):
        assert (
            "".join(chunks) == text
            and max(map(len, chunks)) <= 256 * exact_dedup.MAX_CLAUSES
        )


def test_drop_exact_duplicates_keeps_one_row_per_group(spark):
    docs = documents(spark, make_edge_case_rows()).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert bag(deduplicated.select("doc_id")) == bag(
        [row[:1] for row in collect_rows(get_sql_duplicate_groups(docs)) if row[3]]
    )
