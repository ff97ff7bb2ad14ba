"""Toxicity scoring with k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Toxicity depends on a few words, so a full vocabulary would match texts by topic instead. The vocabulary is
therefore limited to terms associated with toxicity in the training examples, with inverse document frequencies
computed over the whole corpus. Neighbour votes are weighted by squared cosine similarity. The toxic vote share
is converted to a probability by a logistic curve fitted to the examples' leave-one-out votes.

Model size is bounded by ``max_examples`` and ``max_terms``. Every task gets a copy, so scoring needs no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_batch_slices, to_numpy_views, slice_batches
from tillhouse.llm.block_max import BlockMaxIndex, SparseVector
from tillhouse.llm.corpus import materialize_and_clean_shuffle, texts, sanitized_text

TERM = re.compile(r"\w+")
THRESHOLD = 0.5
EVIDENCE_EXAMPLES = 3
VECTOR_COLUMNS = "terms array<int>, weights array<double>"
SCORE_COLUMNS = (
    "score double, evidence array<struct<example_id: long, toxic: int, cosine: double>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size limits and feature selection thresholds.

    At most ``max_examples`` labelled documents are sampled by id hash. A term must be overrepresented in toxic
    examples with a G statistic of at least ``min_significance`` (15 is p = 0.0001), and at least ``min_toxic_share``
    of the examples containing it must be toxic. The ``max_terms`` most significant terms are kept.
    """

    max_examples: int = 50_000
    max_terms: int = 2_048
    min_significance: float = 15.0
    min_toxic_share: float = 0.5
    neighbours: int = 31


@dataclass(frozen=True)
class IdfVocabulary:
    """A term-to-index mapping and the inverse document frequency of each term."""

    numbers: dict[str, int]
    idf: np.ndarray

    def vector(self, text: str) -> SparseVector:
        """Return the L2-normalised vector of ``(1 + ln count) * idf``, empty if the text has no vocabulary terms."""
        counts = Counter(filter(self.numbers.__contains__, extract_terms(text)))
        term_indices = np.fromiter(map(self.numbers.get, counts), np.int32, len(counts))
        weights = (
            1 + np.log(np.fromiter(counts.values(), float, len(counts)))
        ) * self.idf[term_indices]
        return term_indices, weights / np.sqrt(weights @ weights)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier holding the indexed examples, sorted by id, and the calibration slope and intercept."""

    space: IdfVocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    prior: float
    neighbours: int
    calibration: tuple[float, float] = (0.0, 0.0)

    def vote(self, neighbour_indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the weighted share of toxic neighbours. The prior adds one vote to smooth weak evidence."""
        weights = similarities**2
        return float(
            (weights @ self.labels[neighbour_indices] + self.prior)
            / (weights.sum() + 1)
        )

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Return a text's toxicity score and its nearest examples as ``(id, label, cosine)``."""
        neighbour_indices, similarities = self.index.nearest(
            self.space.vector(text), self.neighbours
        )
        slope, intercept = self.calibration
        evidence_indices = neighbour_indices[:EVIDENCE_EXAMPLES]
        evidence = list(
            zip(
                self.example_ids[evidence_indices].tolist(),
                self.labels[evidence_indices].tolist(),
                similarities.tolist(),
            )
        )
        return (
            float(
                _logistic(
                    slope * self.vote(neighbour_indices, similarities) + intercept
                )
            ),
            evidence,
        )


def extract_terms(text: str) -> list[str]:
    """Tokenize a text into lowercase runs of word characters."""
    return TERM.findall(text.lower())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the rows of ``docs`` labelled 0 or 1 in ``labels``, which has columns ``(doc_id, toxic)``.

    Labels with a null id or any other value are ignored. Examples are deduplicated by text, and conflicting labels
    resolve to toxic. With no examples, every text scores 1/3 and passes the default threshold.
    """
    texts_df = texts(docs).drop("doc_key")
    examples_df = materialize_and_clean_shuffle(
        _sample_training_examples(texts_df, labels, config.max_examples)
    )
    n_examples, n_toxic = examples_df.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    prior = (n_toxic + 1) / (n_examples + 3)
    vocabulary = _build_idf_vocabulary(
        texts_df, _select_significant_terms(examples_df, prior, config)
    )

    def vectorize(batch: pa.RecordBatch) -> Iterable:
        return zip(*map(vocabulary.vector, batch["text"].to_pylist()))

    vectors_df = materialize_and_clean_shuffle(
        map_batch_slices(
            examples_df, lambda: vectorize, ["doc_id", "toxic"], VECTOR_COLUMNS
        )
    )
    table = vectors_df.toArrow().sort_by("doc_id")
    index = BlockMaxIndex(
        [vector for batch in table.to_batches() for vector in _iter_vectors(batch)],
        len(vocabulary.idf),
    )
    example_ids = table["doc_id"].to_numpy()
    example_labels = table["toxic"].to_numpy()
    model = ToxicityModel(
        vocabulary, index, example_ids, example_labels, prior, config.neighbours
    )
    return replace(model, calibration=_calibrate(model, vectors_df))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, evidence)`` per row; ``evidence`` lists the nearest examples, with ties broken by id.

    A score depends only on the text. Texts with no vocabulary terms, including null and empty ones, have no
    evidence and get the score calibrated for such texts during training.

    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """

    def score_batch(batch: pa.RecordBatch) -> Iterable:
        return zip(*map(model.judge, batch["text"].to_pylist()))

    return map_batch_slices(
        texts(docs).drop("doc_key"), lambda: score_batch, ["doc_id"], SCORE_COLUMNS
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""

    def score_texts(text_array: pa.Array) -> pa.Array:
        return pa.array(
            [model.judge(text.as_py())[0] for text in text_array], pa.float64()
        )

    return docs.filter(F.arrow_udf(score_texts, "double")(sanitized_text()) < threshold)


def _sample_training_examples(
    texts_df: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled documents as ``(text, doc_id, toxic)``, deduplicated by id and by text."""
    valid_labels_df = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).filter(F.col("toxic").isin(0, 1))
    matched_labels_df = materialize_and_clean_shuffle(
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts_df, "doc_id", "left_semi")
    )
    # Downsample first so the input to the global sort and limit stays near ``limit``, regardless of the task count.
    sample_key = F.pmod(F.xxhash64("doc_id"), 1 << 40) / (1 << 40)
    sample_df = (
        matched_labels_df.filter(
            sample_key * matched_labels_df.count() <= 2 * limit + 100
        )
        .orderBy(sample_key, "doc_id")
        .limit(limit)
    )
    deduplicated_df = (
        texts_df.join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    return deduplicated_df.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )


def _select_significant_terms(
    examples_df: DataFrame, prior: float, config: TrainingConfig
) -> list[str]:
    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_freqs_by_label = Counter(), Counter()
            for text, label in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                doc_freqs_by_label[label].update(set(extract_terms(text)))
            for label, counts in enumerate(doc_freqs_by_label):
                terms = pa.array(counts.keys(), pa.string())
                doc_freqs = pa.array(counts.values(), pa.int64())
                yield pa.record_batch(
                    {
                        "term": terms,
                        "label": np.full(len(counts), label),
                        "holders": doc_freqs,
                    }
                )

    def g_test_component(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    by_term = examples_df.mapInArrow(
        count_terms, "term string, label long, holders long"
    ).groupBy("term")
    totals_df = by_term.agg(
        F.sum("holders").alias("holders"),
        F.sum(F.col("holders") * F.col("label")).alias("toxic"),
    )
    doc_freq = F.col("holders")
    toxic_freq = F.col("toxic")
    g_statistic = g_test_component(toxic_freq, doc_freq * prior) + g_test_component(
        doc_freq - toxic_freq, doc_freq * (1 - prior)
    )
    is_mostly_toxic = toxic_freq >= doc_freq * max(prior, config.min_toxic_share)
    significant_df = totals_df.filter(
        is_mostly_toxic & (g_statistic >= config.min_significance)
    )
    return [
        row.term
        for row in significant_df.orderBy(g_statistic.desc(), "term")
        .limit(config.max_terms)
        .collect()
    ]


def _build_idf_vocabulary(texts_df: DataFrame, terms: Sequence[str]) -> IdfVocabulary:
    """Compute each term's IDF over the whole corpus. An extra, final counter holds the total document count."""
    term_to_index = {term: term_index for term_index, term in enumerate(terms)}

    def count_document_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary_terms = frozenset(term_to_index)
        doc_freqs = Counter()
        n_docs = 0
        for batch in slice_batches(batches):
            n_docs += batch.num_rows
            for text in batch["text"].to_pylist():
                doc_freqs.update(vocabulary_terms.intersection(extract_terms(text)))
        partition_counts = [*map(doc_freqs.__getitem__, terms), n_docs]
        yield pa.record_batch(
            {"number": range(len(partition_counts)), "holders": partition_counts}
        )

    counts = np.zeros(len(terms) + 1)
    partial_counts_df = texts_df.select("text").mapInArrow(
        count_document_frequencies, "number long, holders long"
    )
    for term_index, doc_freq in (
        partial_counts_df.groupBy("number").sum("holders").collect()
    ):
        counts[term_index] = doc_freq
    return IdfVocabulary(
        term_to_index, 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
    )


def _calibrate(model: ToxicityModel, vectors_df: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling to the leave-one-out votes using Newton's method and return ``(slope, intercept)``."""

    def compute_leave_one_out_votes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = []
            for doc_id, vector in zip(
                batch["doc_id"].to_pylist(), _iter_vectors(batch)
            ):
                neighbour_indices, similarities = model.index.nearest(
                    vector, model.neighbours + 1
                )
                non_self_positions = np.flatnonzero(
                    model.example_ids[neighbour_indices] != doc_id
                )[: model.neighbours]
                votes.append(
                    model.vote(
                        neighbour_indices[non_self_positions],
                        similarities[non_self_positions],
                    )
                )
            yield pa.record_batch(
                {"vote": pa.array(votes, pa.float64()), "toxic": batch["toxic"]}
            )

    votes_table = vectors_df.mapInArrow(
        compute_leave_one_out_votes, "vote double, toxic int"
    ).toArrow()
    labels = votes_table["toxic"].to_numpy()
    n_toxic = labels.sum()
    n_non_toxic = len(labels) - labels.sum()
    # Label smoothing and one pseudo-example with no neighbours keep the coefficients finite on any data.
    targets = np.append(
        np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2)),
        model.prior,
    )
    features = np.column_stack(
        (np.append(votes_table["vote"].to_numpy(), model.prior), np.ones(len(targets)))
    )
    coefficients = np.zeros(2)
    ridge = np.diag([1e-3, 1e-9])
    for _ in range(100):
        scores = _logistic(features @ coefficients)
        hessian = (features.T * (scores * (1 - scores))) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (scores - targets) + ridge @ coefficients
        )
        coefficients -= step / max(1, np.abs(step).max() / 2)
    return float(coefficients[0]), float(coefficients[1])


def _iter_vectors(batch: pa.RecordBatch) -> Iterable[SparseVector]:
    return zip(to_numpy_views(batch["terms"]), to_numpy_views(batch["weights"]))


def _logistic(value):
    return 0.5 + 0.5 * np.tanh(value / 2)
