"""Tests for the block-max index against brute force, and for toxicity scores against held-out labels.

The toxic words in the small corpora are made up for the tests.
"""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, create_df, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    read_input_rows,
    join_words,
)
from tillhouse.llm import block_max, jobs
from tillhouse.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

TOXIC_WORDS = ["grobnik", "zarf", "blegh", "snarg"]


def make_labelled_docs(num_docs=300):
    rng = random.Random(4)
    rows = [
        (
            doc_id,
            join_words(
                generate_words(doc_id, 30),
                rng.choices(TOXIC_WORDS, k=3 * (doc_id % 5 == 0)),
            ),
        )
        for doc_id in range(num_docs)
    ]
    return rows, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(num_docs)]


def fit(spark, rows, labels, **options):
    return fit_toxicity(
        documents(spark, rows),
        create_df(spark, labels, "doc_id long, toxic int"),
        TrainingConfig(**options),
    )


def sparse(dense):
    return np.flatnonzero(dense), dense[dense > 0]


@pytest.mark.parametrize("count", [1, 10, 5000])
def test_index_returns_exact_top_k_with_ties_broken_by_position(count):
    rng = np.random.default_rng(count)
    # Multiples of 1/8 multiply and add without floating-point error, so ties are exact.
    dense = rng.integers(1, 9, (3050, 40)) / 8 * (rng.random((3050, 40)) < 0.06)
    index = block_max.BlockMaxIndex([sparse(row) for row in dense[:3000]], 40)
    for query in dense[3000:]:
        dot_products = dense[:3000] @ query
        expected = np.argsort(-dot_products, kind="stable")[
            : min(count, np.count_nonzero(dot_products))
        ]
        positions, scores = index.nearest(sparse(query), count)
        assert (
            positions.tolist() == expected.tolist()
            and scores.tolist() == dot_products[expected].tolist()
        )


def test_index_prunes_low_scoring_blocks(monkeypatch):
    index = block_max.BlockMaxIndex(
        [sparse(np.array([1 / i])) for i in range(1, 10_000)], 1
    )
    read_counts, expand = [], block_max._expand
    monkeypatch.setattr(
        block_max,
        "_expand",
        lambda *args: read_counts.append(len(expand(*args)[0])) or expand(*args),
    )
    assert (
        index.nearest(sparse(np.ones(1)), 3)[0].tolist() == [0, 1, 2]
        and sum(read_counts) < 500
    )


def test_held_out_precision_recall_and_calibration(spark, large_dir):
    ground_truth = dict(read_input_rows(large_dir, "labels", ("doc_id", "toxic")))
    rows = collect_rows(jobs.toxicity_scores(spark, large_dir))
    assert len(rows) == len(read_input_rows(large_dir))
    assert all(
        row[1] == (zlib.crc32(str(row[0]).encode()) % 5 == 0)
        and row[3] == (row[2] >= 0.5)
        for row in rows
    )
    scores, labels = np.array(
        [
            (row[2], ground_truth[row[0]])
            for row in rows
            if row[1] and row[0] in ground_truth
        ]
    ).T
    assert (
        labels[scores >= 0.5].mean() > 0.9 and (scores[labels == 1] >= 0.5).mean() > 0.8
    )
    assert (
        abs(scores.mean() - labels.mean()) < 0.02
        and ((scores - labels) ** 2).mean() < 0.25 * labels.var()
    )


def test_scores_ignore_held_out_labels(spark, sample_dir, tmp_path):
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    flipped_label = F.when(jobs.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = jobs.read_table(spark, sample_dir).select("doc_id", "text")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    scored_dfs = (
        jobs.toxicity_scores(spark, input_dir)
        for input_dir in (sample_dir, str(tmp_path))
    )
    baseline_scores, flipped_label_scores = (
        dict(collect_rows(df.select("doc_id", "score"))) for df in scored_dfs
    )
    assert flipped_label_scores == pytest.approx(baseline_scores)


def test_handles_edge_case_rows_and_labels(hostile_spark):
    rows, labels = make_labelled_docs()
    rows += [
        *make_edge_case_rows(),
        (None, "ZARF, zarf!"),
        (400, "a grobnik"),
        (400, "a grobnik"),
        (400, "a friend"),
    ]
    labels += [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (0, 1),
        (9000, 0),
        (9100, 0),
        (9103, 0),
        (77_777, 1),
    ]
    model = fit(hostile_spark, rows, labels)
    docs = documents(hostile_spark, rows)

    def is_toxic(text):
        return any(word in (text or "").lower() for word in TOXIC_WORDS)

    scored_rows = collect_rows(score_toxicity(docs, model))
    assert all(
        0 < score < 1 and bool(evidence) == (score >= 0.5)
        for _, score, evidence in scored_rows
    )
    assert bag([(doc_id, score >= 0.5) for doc_id, score, _ in scored_rows]) == bag(
        [(doc_id, is_toxic(text)) for doc_id, text in rows]
    )
    assert bag(drop_toxic(docs, model)) == bag(
        [row for row in collect_rows(docs) if not is_toxic(row[1])]
    )


def test_training_sample_is_capped_but_idf_uses_all_documents(spark):
    rows, labels = make_labelled_docs(1000)
    model = fit(spark, rows, labels, max_examples=200)
    assert len(model.labels) == 200 and set(model.space.numbers) == set(TOXIC_WORDS)
    idf = {
        word: 1 + math.log(1001 / (1 + sum(word in text for _, text in rows)))
        for word in TOXIC_WORDS
    }

    def compute_normalized_tfidf(text):
        weights = np.array(
            [
                (1 + math.log(text.count(word))) * idf[word] if word in text else 0
                for word in TOXIC_WORDS
            ]
        )
        return weights / (np.linalg.norm(weights) or 1)

    query = "zarf zarf zarf snarg and more"
    cosines = {
        doc_id: compute_normalized_tfidf(rows[doc_id][1])
        @ compute_normalized_tfidf(query)
        for doc_id in model.example_ids
    }
    evidence = model.judge(query)[1]
    assert [cosine for _, _, cosine in evidence] == pytest.approx(
        sorted(cosines.values(), reverse=True)[:3]
    )
    assert all(
        label == 1 and cosine == pytest.approx(cosines[doc_id])
        for doc_id, label, cosine in evidence
    )


@pytest.mark.parametrize(
    "labels", [[], [(doc_id, 0) for doc_id in range(50)]], ids=["none", "all clean"]
)
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    rows, _ = make_labelled_docs(50)
    assert drop_toxic(documents(spark, rows), fit(spark, rows, labels)).count() == 50
