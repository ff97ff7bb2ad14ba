"""Copy-on-write updates and deletes that replace only the affected Parquet files.

New files are staged with a manifest of their target paths. A single rename then commits the change, however many
tables it spans, and the files are swapped in. A failure before that rename leaves the data unchanged; after it,
``finish`` completes the swap.

Deleting rows and nullifying columns never shuffle full rows. Matching rows are found by scanning only the required
columns, and are recorded in bitmaps. Each affected file is then rewritten by a task that has those bitmaps. Large
files are divided into splits, each with its own task and output file.
"""

from __future__ import annotations

import hashlib
import json
import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources import files
from tillhouse.sources.parquet import read_tree
from tillhouse.sources.scratch import materialize, release_materialized

STAGED, DONE = "staged", "done"
SWAP_MANIFEST_FILE = "_swaps.json"
# Internal columns that identify a row's output file and whether the row is marked for modification.
FILE, MARKED = "_file", "_marked"
# Number of consecutive rows of a file covered by one bitmap block, stored as 64-bit words.
ROWS_PER_BLOCK = 1024
# Maximum blocks broadcast per job (about 32 MB), unless a single file has more. The rest go to subsequent jobs.
BLOCKS_PER_JOB = 1 << 17
# Approximate file count and size limits for packing small files into one task.
FILES_PER_TASK, SHARED_TASK_BYTES = 8, 1 << 20
# Larger files are divided at row group boundaries into splits of about this size.
PIECE_BYTES = 128 << 20

# Adds the ``MARKED`` column. Null is treated as false, and unmarked rows may be dropped.
RowMarker = Callable[[DataFrame], DataFrame]
# A narrow transformation that modifies or filters individual rows without a shuffle.
RowTransform = Callable[[DataFrame], DataFrame]
# Receives the URIs of the files about to be split, and may map each to a file name suffix for its new splits.
PreCommitHook = Callable[[Sequence[str]], Mapping[str, str]]


@dataclass(frozen=True)
class RewriteManager:
    """Manages rewrites of the files under ``root``, which must have only one writer at a time.

    Replaced files are deleted only in scratch space created by this application. Elsewhere they are retained under
    ``_replaced``, where no table reads them, and cleanup is left to the owner of ``root``.
    """

    spark: SparkSession
    root: str

    @contextmanager
    def begin(self) -> Iterator[RewriteTransaction]:
        """Yield a transaction that commits if the ``with`` block succeeds. Empty transactions are not recorded."""
        if self.unfinished():
            raise RuntimeError(
                f"rewrite {self.unfinished()[0]} of {self.root} must be finished first"
            )
        rewrite_id = (
            max(files.list_folder_numbers(self.spark, self._records, DONE), default=0)
            + 1
        )
        with files.drafting(self.spark, self._records) as staging_dir:
            transaction = RewriteTransaction(self.spark, self.root, staging_dir)
            yield transaction
            if transaction.swaps:
                files.write_text(
                    self.spark,
                    f"{staging_dir}/{SWAP_MANIFEST_FILE}",
                    json.dumps(transaction.swaps),
                )
                files.publish_folder(
                    self.spark, staging_dir, f"{self._records}/{STAGED}={rewrite_id}"
                )
        self.finish()

    def unfinished(self) -> list[int]:
        """Return the IDs of committed rewrites whose files have not all been swapped in."""
        return files.list_folder_numbers(self.spark, self._records, STAGED)

    def finish(self) -> None:
        """Complete all committed rewrites by swapping in their staged files."""
        for rewrite_id in self.unfinished():
            staged_rewrite_dir = f"{self._records}/{STAGED}={rewrite_id}"
            swaps = json.loads(
                files.read_text(
                    self.spark, f"{staged_rewrite_dir}/{SWAP_MANIFEST_FILE}"
                )
            )
            files.swap_in(
                self.spark,
                staged_rewrite_dir,
                self.root,
                swaps,
                keep_in=f"{self._replaced}/rewrite={rewrite_id}",
            )
            files.publish_folder(
                self.spark, staged_rewrite_dir, f"{self._records}/{DONE}={rewrite_id}"
            )

    def kept_folders(self) -> list[str]:
        """Return the directories that retain replaced files, which still contain the original rows."""
        rewrite_ids = files.list_folder_numbers(self.spark, self._replaced, "rewrite")
        return [f"{self._replaced}/rewrite={rewrite_id}" for rewrite_id in rewrite_ids]

    @property
    def _records(self) -> str:
        return f"{self.root}/_rewrites"

    @property
    def _replaced(self) -> str:
        return f"{self.root}/_replaced"


class RewriteTransaction:
    """An uncommitted rewrite. Its methods may run concurrently on disjoint sets of files."""

    def __init__(self, spark: SparkSession, root: str, draft: str) -> None:
        self._spark, self._draft = spark, draft
        self._root_path = files.strip_scheme_and_authority(spark, root)
        self._draft_path = files.strip_scheme_and_authority(spark, draft)
        # Maps each target path under the root to its staged file, or to None if the target is to be removed.
        self.swaps: dict[str, str | None] = {}

    def delete_rows(
        self,
        folder: str,
        needed: StructType,
        mark_rows: RowMarker,
        preprocess: RowTransform | None = None,
        before_split: PreCommitHook | None = None,
    ) -> None:
        """Delete marked rows from all files under ``folder``. ``needed`` defines the columns ``mark_rows`` reads.

        ``preprocess`` is applied to the scanned rows both before they are marked and before they are rewritten.
        ``before_split`` is required if a consumer, such as a file stream, tracks the files in ``folder`` by name.
        """
        self._edit(
            folder,
            needed,
            mark_rows,
            preprocess,
            before_split,
            lambda rows: rows.filter(f"{MARKED} IS NOT TRUE"),
        )

    def blank_columns(
        self,
        folder: str,
        needed: StructType,
        mark_rows: RowMarker,
        names: Sequence[str],
        preprocess: RowTransform | None = None,
        before_split: PreCommitHook | None = None,
    ) -> None:
        """Set the named columns to null in the rows that ``delete_rows`` would delete."""
        self._edit(
            folder,
            needed,
            mark_rows,
            preprocess,
            before_split,
            lambda rows: nullify_marked_rows(rows, names),
        )

    def add_rows(self, rows: DataFrame, folder: str) -> None:
        """Append ``rows`` to ``folder`` as new files."""
        files.make_folder(self._spark, folder)
        relative_dir = _get_relative_path(
            self._root_path, files.strip_scheme_and_authority(self._spark, folder)
        )
        self.swaps.update(
            {
                f"{relative_dir}/{path.split('/')[-1]}": path
                for path in self._write(rows)
            }
        )

    def replace_files(
        self, old_uris: Iterable[str], rows: DataFrame, target_uris: Mapping[str, str]
    ) -> None:
        """Replace the files at ``old_uris`` with ``rows``, writing one file per distinct ``FILE`` value.

        ``target_uris`` maps each ``FILE`` value to its destination URI.
        """
        self._replace(
            old_uris, rows.repartition(FILE).sortWithinPartitions(FILE), target_uris
        )

    def _edit(
        self,
        folder: str,
        needed: StructType,
        mark_rows: RowMarker,
        preprocess: RowTransform | None,
        before_split: PreCommitHook | None,
        transform: RowTransform,
    ) -> None:
        """Rewrite files with marked rows. Each file (or its first split) keeps its name so streams don't reread it."""
        bitmaps_df = materialize(
            _encode_mark_bitmaps(
                mark_rows(
                    _add_row_positions(
                        read_tree(self._spark, folder, needed), preprocess
                    )
                )
            )
        )
        affected_files = (
            bitmaps_df.groupBy("_uri", "_bytes")
            .agg(F.count("*").alias("blocks"))
            .collect()
        )
        large_file_uris = [
            file["_uri"] for file in affected_files if file["_bytes"] > PIECE_BYTES
        ]
        suffix_by_uri = (
            before_split(large_file_uris) if before_split and large_file_uris else {}
        )
        for file_batch in _batch_files(sorted(affected_files)):
            uris = [file["_uri"] for file in file_batch]
            session = _whole_file_session(
                self._spark, max(file["_bytes"] for file in file_batch)
            )
            indexed_df = _add_row_positions(
                read_with_all_columns(session, uris, needed), preprocess
            )
            marked_df = _apply_mark_bitmaps(
                indexed_df, bitmaps_df.filter(F.col("_uri").between(uris[0], uris[-1]))
            )
            self._replace(
                uris,
                transform(marked_df).drop(MARKED),
                dict(_iter_split_uris(file_batch, suffix_by_uri)),
            )
        release_materialized(bitmaps_df)

    def _replace(
        self, old_uris: Iterable[str], rows: DataFrame, target_uris: Mapping[str, str]
    ) -> None:
        """Replace files as in ``replace_files``, assuming rows with the same ``FILE`` are already in one partition."""
        staged_paths = self._write(rows, [FILE])
        staged_by_uri = {
            target_uris[path.split("/")[-2].removeprefix(f"{FILE}=")]: path
            for path in staged_paths
        }
        if len(staged_by_uri) < len(staged_paths):
            raise RuntimeError(
                "a file was written in several parts, so swapping it in would lose rows"
            )
        swaps_by_uri = dict.fromkeys(old_uris) | staged_by_uri
        self.swaps.update(
            {
                _get_relative_path(self._root_path, files.uri_to_path(uri)): path
                for uri, path in swaps_by_uri.items()
            }
        )

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> list[str]:
        output_dir = f"{self._draft}/{uuid.uuid4().hex}"
        rows.write.option("maxRecordsPerFile", 0).parquet(
            output_dir, partitionBy=list(partition_by)
        )
        written_uris = read_tree(self._spark, output_dir, rows.schema).inputFiles()
        return [
            _get_relative_path(self._draft_path, files.uri_to_path(uri))
            for uri in written_uris
        ]


def nullify_marked_rows(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Set the named columns to null in rows where ``MARKED`` is true."""
    return rows.withColumns(
        {name: F.when(F.col(MARKED), None).otherwise(F.col(name)) for name in names}
    )


def read_with_all_columns(
    spark: SparkSession, uris: Sequence[str], needed: StructType, **options: str
) -> DataFrame:
    """Read the given files with their merged schema plus the ``needed`` columns, so a rewrite drops no columns."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    merged_schema = (
        spark.read.option("mergeSchema", True).parquet(*escaped_paths).schema
    )
    fields_by_name = {field.name: field for field in (*merged_schema, *needed)}
    return (
        spark.read.schema(StructType(list(fields_by_name.values())))
        .options(**options)
        .parquet(*escaped_paths)
    )


def _add_row_positions(
    scan_df: DataFrame, preprocess: RowTransform | None
) -> DataFrame:
    """Add the file's ``_uri`` and ``_bytes`` and the row's ``_piece``, ``_block`` and ``_offset``, then preprocess."""
    position_cols = {
        "_uri": F.col("_metadata.file_path"),
        "_bytes": F.col("_metadata.file_size"),
        "_piece": F.expr(f"_metadata.file_block_start DIV {PIECE_BYTES}"),
        "_block": F.expr(f"_metadata.row_index DIV {ROWS_PER_BLOCK}"),
        "_offset": (F.col("_metadata.row_index") % ROWS_PER_BLOCK).cast("int"),
    }
    indexed_df = scan_df.withColumns(position_cols)
    return preprocess(indexed_df) if preprocess else indexed_df


def _encode_mark_bitmaps(rows: DataFrame) -> DataFrame:
    """Return one row per block that contains marked rows, with their offsets encoded in the ``_words`` bitmap."""
    word_exprs = [
        f"bit_or(if(_offset DIV 64 = {word_index}, shiftleft(1L, _offset % 64), 0))"
        for word_index in range(ROWS_PER_BLOCK // 64)
    ]
    return (
        rows.filter(MARKED)
        .groupBy("_uri", "_bytes", "_block")
        .agg(F.array(*map(F.expr, word_exprs)).alias("_words"))
    )


def _apply_mark_bitmaps(rows: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Broadcast join the bitmaps to ``rows``, replacing the position columns with ``FILE`` and ``MARKED``."""
    uri_hash = F.sha2("_uri", 256).alias(FILE)
    joined_df = rows.select("*", uri_hash).join(
        F.broadcast(bitmaps_df.select(uri_hash, "_block", "_words")),
        [FILE, "_block"],
        "left",
    )
    is_marked = F.expr("bit_get(_words[int(_offset DIV 64)], _offset % 64) = 1")
    marked_df = joined_df.withColumns(
        {FILE: F.concat_ws("-", FILE, "_piece"), MARKED: is_marked}
    )
    return marked_df.drop("_uri", "_bytes", "_piece", "_block", "_offset", "_words")


def _iter_split_uris(
    file_batch: Sequence[Row], suffix_by_uri: Mapping[str, str]
) -> Iterator[tuple[str, str]]:
    """Yield each split's ``FILE`` value and URI. Splits after a file's first get new names in the same directory."""
    for file in file_batch:
        uri, write_id = file["_uri"], uuid.uuid4().hex
        uri_hash = hashlib.sha256(uri.encode()).hexdigest()
        file_suffix = f"{write_id}{suffix_by_uri.get(uri, '')}.parquet"
        for split_index in range(math.ceil(file["_bytes"] / PIECE_BYTES)):
            yield f"{uri_hash}-{split_index}", (
                f"{posixpath.dirname(uri)}/part-{split_index:05}-{file_suffix}"
                if split_index
                else uri
            )


def _batch_files(affected_files: Sequence[Row]) -> Iterator[list[Row]]:
    """Yield batches of consecutive files that fit within ``BLOCKS_PER_JOB``. An oversized file gets its own batch."""
    file_batch, block_count = [], 0
    for file in affected_files:
        if file_batch and block_count + file.blocks > BLOCKS_PER_JOB:
            yield file_batch
            file_batch, block_count = [], 0
        file_batch.append(file)
        block_count += file.blocks
    if file_batch:
        yield file_batch


def _whole_file_session(spark: SparkSession, largest_bytes: int) -> SparkSession:
    """Return a cloned session in which each task reads a few whole files and writes as many, without sorting rows.

    Each split of a large file counts as one file. The session is cloned so that these settings do not affect
    concurrent jobs.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    max_partition_bytes = min(max(largest_bytes, SHARED_TASK_BYTES), PIECE_BYTES)
    session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set(
        "spark.sql.files.openCostInBytes", max_partition_bytes // FILES_PER_TASK
    )
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", 2 * FILES_PER_TASK)
    return session


def _get_relative_path(folder: str, path: str) -> str:
    prefix = folder.rstrip("/") + "/"
    if not path.startswith(prefix):
        raise ValueError(f"{path} does not lie below {folder}")
    return path.removeprefix(prefix)
