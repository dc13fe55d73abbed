"""Store token ids as Parquet list columns, with a layout optimised for selective reads.

Files are range-partitioned by ascending ``doc_id``. Token ids are dictionary or delta encoded, and the other columns
are delta encoded. Small row groups and pages, combined with Parquet page indexes, let a reader fetch a few
documents or a range of the token stream, and the list column is pruned when only counts are needed.
A manifest with one row per file records each file's start offset in the stream.

Each task writes its own file through Arrow, which handles long lists several times faster than a row-based
writer. A retried task rewrites the same file. The files are read with Spark.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise import filesystem
from lapsewise.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_runs,
    slice_batches,
)
from lapsewise.llm.chunks import ChunkedEncoder
from lapsewise.llm.corpus import estimate_num_partitions, total_text_bytes, select_texts
from lapsewise.llm.tokens import encode_with_end_id, broadcast_encoder
from lapsewise.operators.joins import broadcast_if_small
from lapsewise.runtime import create_local_df
from lapsewise.sources.folders import Folder
from lapsewise.sources.versions import Versions

_TOKEN_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>, part int"
_FILE_SCHEMA = (
    "part int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_MANIFEST_SCHEMA = f"{_FILE_SCHEMA}, start long"


@dataclass(frozen=True)
class FileLayout:
    """Parquet file sizing and encoding options.

    Dictionary encoding suits natural text, while delta encoding suits near-uniformly distributed ids.
    Unless ``n_files`` is set, the file count is derived from the total text size. Documents never span row groups.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    n_files: int | None = None
    text_bytes_per_file: int = 512 << 20
    row_group_tokens: int = 1_000_000
    page_bytes: int = 256 << 10
    page_rows: int = 128

    def writer(self, stream: pa.NativeFile, schema: pa.Schema) -> pq.ParquetWriter:
        """Create a Parquet writer configured with this layout."""
        dictionary_columns = {"dictionary": ["ids.list.element"], "delta": []}[
            self.encoding
        ]
        column_paths = [
            f"{name}.list.element" if name == "ids" else name for name in schema.names
        ]
        return pq.ParquetWriter(
            stream,
            schema,
            compression="zstd",
            use_dictionary=dictionary_columns or False,
            column_encoding={
                path: "DELTA_BINARY_PACKED"
                for path in column_paths
                if path not in dictionary_columns
            },
            data_page_size=self.page_bytes,
            max_rows_per_page=self.page_rows,
            write_page_index=True,
        )

    def row_groups(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Yield one table per row group, bucketing documents by ``offset // row_group_tokens``."""

        def split_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
            for batch in batches:
                buckets = batch["offset"].to_numpy() // self.row_group_tokens
                yield from (
                    (buckets[start], batch.slice(start, length))
                    for start, length in zip(*find_runs(buckets))
                )

        for _, group in itertools.groupby(split_batches(), lambda pair: pair[0]):
            yield pa.Table.from_batches(batch for _, batch in group)


@dataclass(frozen=True)
class TokenStore:
    """One complete version of a tokenised corpus."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> TokenStore:
        """Open the latest version of the store at ``location``."""
        return cls(spark, Versions(spark, location).latest())

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        location: str,
        tokenizer_path: str,
        end_id: int,
        layout: FileLayout = FileLayout(),
    ) -> TokenStore:
        """Encode each full text with the ``tokenizers`` library, append ``end_id``, and write in ``doc_id`` order.

        A null or empty text is stored as just the end id. Rows are not deduplicated: null ids sort first,
        and duplicate ids are ordered by text. Extra columns are ignored regardless of their names,
        and an empty input produces an empty store.
        """
        spark = docs.sparkSession
        texts = select_texts(docs)
        n_files = layout.n_files or estimate_num_partitions(
            spark, total_text_bytes(texts), layout.text_bytes_per_file
        )
        partitioned = texts.repartitionByRange(n_files, "doc_id")
        get_encoder = broadcast_encoder(spark, tokenizer_path)
        with Versions(spark, location).writing() as folder:
            tokens_dir = filesystem.create_directory(spark, f"{folder}/tokens")
            file_stats = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
                lambda batches: _write_file(
                    tokens_dir, layout, _tokenize(batches, get_encoder(), end_id)
                ),
                _FILE_SCHEMA,
            )
            files = sorted(file_stats.collect())
            starts = itertools.accumulate((file.n_tokens for file in files), initial=0)
            manifest = create_local_df(
                spark,
                [(*file, start) for file, start in zip(files, starts)],
                _MANIFEST_SCHEMA,
            )
            manifest.coalesce(1).write.parquet(f"{folder}/manifest")
        return cls(spark, folder)

    def manifest(self) -> DataFrame:
        """Return one row per file with its partition id, ``doc_id`` range, counts and global start offset."""
        return self._read("manifest", _MANIFEST_SCHEMA)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document.

        Column pruning and ``doc_id`` filters are pushed down to the Parquet pages.
        """
        return self._with_starts(self._tokens())

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Return the token range ``[start, stop)`` as ``doc_id``, ``start`` and ``ids`` per document slice."""
        files = self.manifest().filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        first, last = files.agg(
            F.min(F.struct("part", "start")), F.max(F.struct("part", "start"))
        ).collect()[0]
        part = F.col("part")
        offset = F.col("offset")
        predicate = F.lit(False)
        if first and start < stop:
            # Page index pruning only works for predicates that compare a stored column with a literal.
            preceding_docs = self._tokens().filter(
                (part == first.part) & (offset <= start - first.start)
            )
            lower_bound = (part > first.part) | (
                offset >= preceding_docs.agg(F.max(offset)).collect()[0][0]
            )
            upper_bound = (part < last.part) | (offset < stop - last.start)
            predicate = part.between(first.part, last.part) & lower_bound & upper_bound
        begin = F.greatest("start", F.lit(start))
        end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
        sliced_ids = F.slice(
            "ids", (begin - F.col("start") + 1).cast("int"), (end - begin).cast("int")
        )
        docs = self._with_starts(self._tokens().filter(predicate))
        return docs.select("doc_id", begin.alias("start"), sliced_ids.alias("ids"))

    def _with_starts(self, tokens: DataFrame) -> DataFrame:
        file_starts = broadcast_if_small(self.manifest().select("part", "start"))
        start = (F.col("start") + F.col("offset")).alias("start")
        return tokens.join(file_starts, "part").select(
            "doc_id", start, "n_tokens", "ids"
        )

    def _tokens(self) -> DataFrame:
        return self._read("tokens", _TOKEN_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            filesystem.escape_glob(f"{self.folder}/{name}")
        )


def _tokenize(
    batches: Iterator[pa.RecordBatch], encoder: ChunkedEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise each row, adding the partition id as ``part`` and the token offset within it as ``offset``."""
    next_offset = 0
    for batch in slice_batches(batches):
        ids, counts = encode_with_end_id(encoder, batch["text"], end_id)
        offsets = next_offset + lengths_to_offsets(counts)
        next_offset = offsets[-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "offset": offsets[:-1],
                "n_tokens": counts,
                "ids": to_list_array(ids, counts),
                "part": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
            }
        )


def _write_file(
    folder: str, layout: FileLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to one Parquet file and yield the file's statistics. Empty partitions are skipped."""
    if (first_batch := next(batches, None)) is None:
        return
    filename = f"part-{first_batch['part'][0].as_py():06d}.parquet"
    n_docs = 0
    with Folder(folder).creating(filename) as stream, layout.writer(
        stream, first_batch.schema
    ) as writer:
        for row_group in layout.row_groups(itertools.chain([first_batch], batches)):
            writer.write_table(row_group)
            n_docs += len(row_group)
    yield pa.record_batch(
        {
            "part": first_batch["part"][:1],
            "first_doc_id": first_batch["doc_id"][:1],
            "last_doc_id": row_group["doc_id"][-1:].combine_chunks(),
            "n_docs": [n_docs],
            "n_tokens": [
                row_group["offset"][-1].as_py() + row_group["n_tokens"][-1].as_py()
            ],
        }
    )
