"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import hashlib
import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import create_df
from tillhouse.llm.jobs import equivalent_sql

SYLLABLES = "ka lo mi ne su ta ri vo pe du an el or is um".split()
# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_NAMES = "doc_key row node words seed at score kept shard address document content item_id odd.name".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "one",
    "  two  words\n",
    "It's   they'RE <|endoftext|> x<|startoftext|><|endoftext|>y <|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul e\N{COMBINING ACUTE ACCENT} \N{KELVIN SIGN}",
    "no\xa0break\N{EM SPACE}wide\x85next\x1cfile \x1c \x00 nul",
    "日本語のテキスト。😀😀 𝒳 ½ 1234567",
    "aaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!! </w> a</w>",
]


def generate_words(seed, length):
    """Generate ``length`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=4)) for _ in range(length)]


def join_words(*word_lists):
    """Concatenate word lists into a space-separated string."""
    return " ".join(word for words in word_lists for word in words)


def replace_words(words, positions, prefix="x"):
    """Return a copy of ``words`` with a placeholder word at each of the given ``positions``."""
    return [f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)]


def make_edge_case_rows():
    """Build ``(doc_id, text)`` rows with edge-case and very long texts, null ids, duplicate ids and duplicate rows."""
    shared_text = join_words(generate_words("shared", 80))
    long_text = ". ".join(join_words(generate_words(i, 20)) for i in range(3000))
    rows = list(enumerate(EDGE_CASE_TEXTS, 9000))
    rows += [
        (9100, shared_text),
        (9100, shared_text),
        (9101, shared_text),
        (None, shared_text),
        (-5, long_text),
        (9102, long_text),
    ]
    rows += [
        (9103, join_words(generate_words("one id", 60))),
        (9103, join_words(generate_words("two texts", 60))),
    ]
    return [
        *rows,
        (None, join_words(generate_words("no id", 60))),
        (None, None),
        (None, None),
    ]


def documents(spark, rows):
    """Create a three-partition ``(doc_id, text)`` DataFrame with extra, partly null columns from ``CLASHING_NAMES``."""
    docs = create_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns(
        {name: F.when(F.col("doc_id") % 2 == 0, name) for name in CLASHING_NAMES}
    )


def read_input_rows(data_dir, table="documents", columns=("doc_id", "text")):
    """Read the given columns of an input table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_reference_sql(job, docs):
    """Run a job's equivalent SQL against ``docs`` in DuckDB."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return connection.sql(equivalent_sql(job.__name__)).to_arrow_table()


def rank(doc_id):
    """Return a sort key that orders ids with nulls last."""
    return doc_id is None, doc_id or 0


def sha256(value):
    """Return the SHA-256 hex digest of bytes or a string."""
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()
