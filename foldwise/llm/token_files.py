"""Read and write a tokenized corpus as compressed binary files in the plane format of ``kernels.planes``.

A corpus directory contains ``ids/``, with one file per document range, and ``index/``, a Parquet table that locates
each document's token ids. Every task attempt writes a uniquely named file, which only becomes part of the corpus
through the index that Spark commits last. Orphaned files from failed or duplicate attempts are never read.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.kernels.arrow import iter_key_groups
from foldwise.llm.corpus import map_text_batches
from foldwise.llm.kernels.planes import PlaneLayout, PlaneReader, PlaneWriter
from foldwise.llm.kernels.text import slice_by_size
from foldwise.llm.kernels.tokens import encoder_for, serialize_token_ids
from foldwise.llm.scratch import scratch_tables
from foldwise.llm.tokenizing import broadcast_tokenizer
from foldwise.runtime.files import exists, resolve_arrow_path, qualify_path
from foldwise.runtime.session import get_parallelism
from foldwise.runtime.tasks import Batches, map_batches

INDEX_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, file string, file_start bigint"
)
IDS_PER_READ = 2**20
MAX_TEXT_BYTES_PER_FILE = 2**30


def write_token_files(
    documents: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    end_id: int,
    layout: PlaneLayout = PlaneLayout(),
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ``doc_id`` order.

    A null or empty text yields only the end id, and a long text may span multiple chunks. Null document ids sort first.
    Rows with duplicate ids are all written, ordered by text hash. Other columns are not read. Empty input produces an
    empty corpus. One file is written per task, with more tasks for large inputs. An existing corpus is never
    overwritten.
    """
    spark = documents.sparkSession
    if exists(spark, f"{corpus_dir}/index"):
        raise FileExistsError(f"{corpus_dir} already holds a corpus")
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)
    ids_uri = qualify_path(spark, f"{corpus_dir}/ids")

    def write_partition(batches: Batches) -> Batches:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.planes"
        fs, ids_dir = resolve_arrow_path(ids_uri)
        fs.create_dir(ids_dir)
        with fs.open_output_stream(f"{ids_dir}/{file_name}") as stream:
            writer = PlaneWriter(stream, layout)
            for batch in chain([first_batch], batches):
                ids, lengths = encoder_for(tokenizer_broadcast.value).encode(
                    batch["text"], end_id
                )
                offsets = writer.count + lengths.cumsum() - lengths
                writer.append(ids)
                locations = {
                    "file": pa.repeat(file_name, len(lengths)),
                    "file_start": offsets,
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "n_tokens": lengths, **locations}
                )
            writer.finish()

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    sort_keys = ("doc_id", F.xxhash64("text"))
    [files] = texts.selectExpr(
        f"ceil(nvl(sum(octet_length(text)), 0) / {MAX_TEXT_BYTES_PER_FILE})"
    ).first()
    sorted_texts = texts.repartitionByRange(
        max(get_parallelism(spark), files), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with scratch_tables(spark) as materialize:
        schema = "doc_id bigint, n_tokens bigint, file string, file_start bigint"
        index_entries = materialize(
            map_text_batches(sorted_texts, write_partition, schema)
        ).frame
        # The unpartitioned window processes only one row per file, and file names sort in range partition order.
        files = index_entries.groupBy("file").agg(F.expr("sum(n_tokens) AS ids"))
        files = files.selectExpr(
            "file", "sum(ids) OVER (ORDER BY file) - ids AS ids_before"
        )
        columns = (
            "doc_id",
            "ids_before + file_start AS start",
            "n_tokens",
            "file",
            "file_start",
        )
        index_entries.join(files, "file").selectExpr(*columns).write.parquet(
            f"{corpus_dir}/index"
        )


def read_token_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the per-document index: doc_id, start (global token offset), n_tokens, file and file_start."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{corpus_dir}/index")


def read_token_files(index: DataFrame, corpus_dir: str) -> DataFrame:
    """Return doc_id, start, n_tokens and ``ids`` (little-endian uint32) for a full or filtered corpus index."""
    spark = index.sparkSession
    ids_uri = qualify_path(spark, f"{corpus_dir}/ids")

    def read_partition(batches: Batches) -> Batches:
        fs, ids_dir = resolve_arrow_path(ids_uri)
        for file_name, chunks in groupby(
            _split_batches_by_file(batches), key=lambda chunk: chunk["file"][0].as_py()
        ):
            with fs.open_input_file(f"{ids_dir}/{file_name}") as file:
                reader = PlaneReader(file)
                for chunk in chunks:
                    lengths = chunk["n_tokens"].to_pylist()
                    ids = np.concatenate(
                        list(map(reader.read, chunk["file_start"].to_pylist(), lengths))
                    )
                    yield chunk.select(["doc_id", "start", "n_tokens"]).append_column(
                        "ids", serialize_token_ids(ids, lengths)
                    )

    sorted_index = index.repartitionByRange(
        get_parallelism(spark), "start"
    ).sortWithinPartitions("start")
    return map_batches(
        sorted_index,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _split_batches_by_file(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split index rows into batches that each reference one file and a bounded number of tokens."""
    for batch in batches:
        for _, file_rows in iter_key_groups(batch, "file"):
            yield from slice_by_size(
                file_rows, np.asarray(file_rows["n_tokens"]), IDS_PER_READ
            )
