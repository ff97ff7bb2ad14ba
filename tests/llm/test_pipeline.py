"""Tests for the corpus pipeline on synthetic data, and invariants shared by all jobs."""

import runpy

import pytest

import corpus_pipeline
from tests.helpers import bag, create_df, losing_shuffle_files, collect_rows
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_words,
    join_words,
)
from tillhouse.llm import corpus, jobs


def write_tables(spark, output_dir, rows, labels, benchmark_items):
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    create_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    # The toxic word is made up for the test.
    rows = [
        (
            doc_id,
            join_words(
                generate_words(f"planted {doc_id}", 120), ["grobnik"] * (doc_id < 20)
            ),
        )
        for doc_id in range(100)
    ]
    doc_words = [text.split() for _, text in rows]
    rows += [
        (200, "\n".join(doc_words[30])),
        (201, join_words(replace_words(doc_words[31], [60]))),
        (202, join_words(doc_words[0][:-1])),
    ]
    benchmark_items = [(1, join_words(replace_words(doc_words[40][20:50], [9, 18])))]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(100)]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("planted"),
        rows + make_edge_case_rows(),
        labels,
        benchmark_items,
    )


@pytest.fixture(scope="module")
def no_rows_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("no-rows"), [], [], [])


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, planted_dir):
    docs, dropped_ids = jobs.read_table(spark, planted_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = corpus.materialize_and_clean_shuffle(
            stage(spark, docs, planted_dir)
        )
        assert filtered_df.dtypes == docs.dtypes and not bag(filtered_df) - bag(docs)
        dropped_ids[name], docs = (
            bag([row[0] for row in (bag(docs) - bag(filtered_df)).elements()]),
            filtered_df,
        )
    assert dropped_ids == {
        "toxicity": bag(list(range(20))),
        "exact_dedup": bag([200, 9001, 9003, 9100, 9101, 9102, None, None, None]),
        "near_dedup": bag([201, 9002]),
        "decontamination": bag([40]),
    }
    encoded_rows = collect_rows(corpus_pipeline.run(spark, planted_dir))
    assert bag([row[:1] for row in encoded_rows]) == bag(docs.select("doc_id"))
    assert all(len(ids) == 4 * n_tokens for _, n_tokens, ids, _ in encoded_rows)
    assert [doc_id for doc_id, n_tokens, _, _ in encoded_rows if not n_tokens] == [9000]


@pytest.mark.parametrize("job", jobs.JOBS)
def test_job_returns_one_row_per_document_and_handles_empty_input(
    spark, planted_dir, no_rows_dir, job
):
    result_df = job(spark, planted_dir)
    empty_df = job(spark, no_rows_dir)
    assert bag([row[:1] for row in collect_rows(result_df)]) == bag(
        jobs.read_table(spark, planted_dir).select("doc_id")
    )
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


def test_pipeline_handles_empty_input(spark, no_rows_dir):
    assert corpus_pipeline.run(spark, no_rows_dir).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        jobs.personal_data_spans,
        jobs.benchmark_contamination,
        jobs.exact_duplicate_groups,
    ],
)
def test_native_jobs_run_no_python_on_executors(spark, planted_dir, monkeypatch, job):
    captured_dfs, materialize = [], corpus.materialize
    monkeypatch.setattr(
        corpus, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    captured_dfs.append(job(spark, planted_dir))
    plans = " ".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert len(captured_dfs) > 1
    assert not any(
        operator in plans
        for operator in ("Python", "Arrow", "Pandas", "ExistingRDD", "Cartesian")
    )


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_classes, jobs.repeated_passage_removal]
)
def test_results_are_unchanged_after_shuffle_file_loss(hostile_spark, planted_dir, job):
    with losing_shuffle_files(hostile_spark):
        recovered_df = corpus.materialize_and_clean_shuffle(
            job(hostile_spark, planted_dir)
        )
    assert bag(recovered_df) == bag(job(hostile_spark, planted_dir))


def test_job_runs_from_cli(spark, planted_dir, tmp_path, monkeypatch):
    options = [
        "--set",
        "limit=0",
        "--set",
        f"cache_dir={tmp_path}/cache",
        "--output",
        f"{tmp_path}/out",
    ]
    monkeypatch.setattr(
        "sys.argv",
        ["tillhouse.llm", "job", "document_token_counts", planted_dir, *options],
    )
    runpy.run_module("tillhouse.llm", run_name="__main__")
    token_counts = collect_rows(
        spark.read.parquet(f"{tmp_path}/out").select("n_tokens", "over_limit")
    )
    assert all(
        over_limit == (n_tokens > 0) for n_tokens, over_limit in token_counts
    ) and list(tmp_path.glob("cache/tokenizer=*"))
