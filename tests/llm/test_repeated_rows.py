"""Data skew tests on a synthetic corpus where duplicates of one row make up a third of the data."""

import pytest

from tests.helpers import bag, get_executed_plan
from tillhouse.llm.corpus import fetch_texts, materialize_and_clean_shuffle, texts
from tillhouse.llm.jobs import COUNTING_TOKENIZER
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.token_counts import count_tokens

ROWS, REPEATS = 3000, 1000


@pytest.fixture
def docs(hostile_spark):
    ids_df = hostile_spark.range(ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id"
    )
    return ids_df.selectExpr(
        "doc_id", "if(doc_id = 0, 'one two three', md5(string(doc_id))) AS text"
    )


def test_fetch_texts_salts_only_hot_keys_and_deduplicates(docs):
    for corpus_df, is_salted in ((docs, True), (docs.filter("doc_id > 0"), False)):
        keys_df = materialize_and_clean_shuffle(
            texts(corpus_df).select("doc_id", "doc_key")
        )
        fetched_df = fetch_texts(corpus_df, keys_df.distinct(), keys_df).select(
            "doc_id", "text"
        )
        assert ("_salt" in get_executed_plan(fetched_df)) == is_salted
        assert bag(fetched_df) == bag(corpus_df.distinct())


def test_duplicates_form_one_class_with_one_retained_row(docs):
    classes_df = find_near_duplicates(docs).select("class_size", "kept")
    assert bag(classes_df) == {
        (1, True): ROWS - REPEATS,
        (REPEATS, True): 1,
        (REPEATS, False): REPEATS - 1,
    }


def test_duplicates_are_encoded_once(docs, tmp_path):
    token_counts = bag(
        count_tokens(docs, COUNTING_TOKENIZER, str(tmp_path)).select(
            "doc_id", "n_tokens"
        )
    )
    assert token_counts.total() == ROWS and token_counts[0, 3] == REPEATS
    assert docs.sparkSession.read.parquet(str(tmp_path)).count() == ROWS - REPEATS + 1
