"""Read and write a corpus as files of compressed token ids, ordered by ``doc_id``.

A folder contains ``part-<number>.tok`` files and ``index.parquet``, which has one row per block. A block holds whole
documents and uses its own model, so it can be read, verified and decoded independently. Its little-endian layout is:

- a header: ``VTK1``, the document count, the token count, the payload size in bytes, and the CRC-32 of the ids;
- a document table: the id, null flag and token count of each document;
- the compressed payload, from ``vadose.llm.range_coder``;
- the CRC-32 of all the above.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from vadose.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    rebatch_by_size,
)
from vadose.llm.bpe import ID_TYPE, BytePairCodec
from vadose.llm.documents import DOC_KEY, key_columns, text_or_empty
from vadose.llm.range_coder import compress_ids, decompress_ids
from vadose.operators.balancing import lookup_table
from vadose.sources.folders import repartition_paths
from vadose.storage import (
    exists,
    materialize,
    open_filesystem,
    qualify_path,
    require_absent,
    staging_path,
)

# Coding a block of this many ids takes about 50 MB of memory.
IDS_PER_BLOCK = 1 << 21
INDEX_FILE = "index.parquet"

# Bytes of text to encode per batch. Larger batches need fewer repeated lookups of the same words.
_TEXT_BYTES = 4 << 20
_MAGIC, _HEADER = b"VTK1", "<4sIQQI"
_DOCUMENT_TABLE_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")]
)
_BLOCK_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "part",
            "offset",
            "size",
            "start",
            "n_tokens",
            "n_documents",
            "first_id",
            "last_id",
        ),
        pa.int64(),
    )
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Encode every text, append ``end_id``, and write the ids to a new folder, with one file per ``doc_id`` range.

    A null or empty text is stored as just ``end_id``. Null document ids sort last, ties are broken by text hash, and
    duplicate rows are all written. A block ends with the document that reaches ``block_ids``, however long it is. Empty
    input gives an empty index, and other columns aren't stored. A retried task writes the same bytes, and each file is
    staged and renamed only once complete. The index is written last and marks the folder as complete.
    """
    spark = docs.sparkSession
    codec = BytePairCodec(tokenizer_path)
    require_absent(spark, folder)
    root = qualify_path(spark, folder)
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).withColumns(key_columns())
    sorted_texts = (
        texts.repartitionByRange(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
        .drop("text_hash")
    )
    write_partition = partial(_write_file, root, codec, end_id, block_ids)
    blocks = materialize(
        sorted_texts.mapInArrow(write_partition, from_arrow_schema(_BLOCK_INDEX_SCHEMA))
    )

    # The unpartitioned window only processes one row per task.
    part_sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    part_offsets = part_sizes.select(
        "part", (F.sum("ids").over(Window.orderBy("part")) - col("ids")).alias("before")
    )
    index = blocks.join(lookup_table(part_offsets), "part").withColumn(
        "start", col("before") + col("start")
    )
    index.drop("before").write.parquet(f"{root}/{INDEX_FILE}")


def read_block_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each block's location, global token offset (``start``), token count, and first and last ``doc_id``."""
    index_path = f"{qualify_path(spark, folder)}/{INDEX_FILE}"
    if not exists(f"{index_path}/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no complete token files.")
    return spark.read.schema(from_arrow_schema(_BLOCK_INDEX_SCHEMA)).parquet(index_path)


def read_token_files(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``token_ids``.

    If the inclusive ``id_range`` is given, only the blocks that overlap it are read. A checksum mismatch raises
    ``CorruptBlockError``.
    """
    blocks = read_block_index(spark, folder)
    in_range = lit(True)
    if id_range:
        blocks = blocks.where(
            (col("last_id") >= id_range[0]) & (col("first_id") <= id_range[1])
        )
        in_range = col("doc_id").between(*id_range)
    read_partition = partial(_read_blocks, qualify_path(spark, folder))
    return (
        repartition_paths(blocks)
        .mapInArrow(read_partition, from_arrow_schema(_DOCUMENTS_SCHEMA))
        .where(in_range)
    )


def _file_name(part: int) -> str:
    return f"part-{part:06}.tok"


def _write_file(
    root: str,
    codec: BytePairCodec,
    end_id: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = codec.encode(batch["text"])
        terminated_ids = to_binary_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        return batch.drop_columns("text").append_column("token_ids", terminated_ids)

    part, (filesystem, base_path) = TaskContext.get().partitionId(), open_filesystem(
        root
    )
    target_path = f"{base_path}/{_file_name(part)}"
    filesystem.create_dir(base_path)
    temp_path = staging_path(target_path)
    index = []
    token_offset = 0
    with filesystem.open_output_stream(temp_path) as stream:
        for documents in rebatch_by_size(
            map(encode, rebatch_by_size(batches, _TEXT_BYTES)),
            block_ids * ID_TYPE.itemsize,
            row_bytes=0,
        ):
            block, num_tokens = _pack_block(documents)
            id_range = (
                documents["doc_order"][position].as_py() for position in (0, -1)
            )
            index.append(
                (
                    part,
                    stream.tell(),
                    len(block),
                    token_offset,
                    num_tokens,
                    len(documents),
                    *id_range,
                )
            )
            stream.write(block)
            token_offset += num_tokens
    filesystem.move(temp_path, target_path)
    yield pa.RecordBatch.from_pylist(
        [dict(zip(_BLOCK_INDEX_SCHEMA.names, entry)) for entry in index],
        _BLOCK_INDEX_SCHEMA,
    )


def _read_blocks(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = open_filesystem(root)
    for block in (row for batch in batches for row in batch.to_pylist()):
        name = _file_name(block["part"])
        with filesystem.open_input_file(f"{base_path}/{name}") as file:
            table, ids = _unpack_block(
                file.read_at(block["size"], block["offset"]),
                f"{name} at byte {block['offset']}",
            )
        offsets = lengths_to_offsets(table["n_tokens"])
        doc_ids = pa.array(table["doc_id"].copy(), mask=table["is_null"].copy())
        columns = [
            doc_ids,
            block["start"] + offsets[:-1],
            np.diff(offsets),
            to_binary_array(ids, offsets),
        ]
        yield pa.record_batch(columns, schema=_DOCUMENTS_SCHEMA)


def _pack_block(documents: pa.RecordBatch) -> tuple[bytes, int]:
    """Serialize the documents into a block, and return its bytes and token count."""
    data, offsets = flatten_to_bytes(documents["token_ids"])
    ids = data.view(ID_TYPE)
    table = np.empty(len(documents), _DOCUMENT_TABLE_DTYPE)
    table["doc_id"], table["is_null"] = (
        documents["doc_order"],
        documents["doc_id"].is_null(),
    )
    table["n_tokens"] = np.diff(offsets) // ID_TYPE.itemsize
    payload = compress_ids(ids)
    header = struct.pack(
        _HEADER, _MAGIC, len(table), len(ids), len(payload), zlib.crc32(data)
    )
    return _with_checksum(header + table.tobytes() + payload), len(ids)


def _unpack_block(block: bytes, place: str) -> tuple[np.ndarray, np.ndarray]:
    """Verify and decode a block, and return its document table and token ids."""
    content = block[:-4]
    if not content.startswith(_MAGIC) or block != _with_checksum(content):
        raise CorruptBlockError(f"The block in {place} fails its checksum.")
    _, num_documents, num_tokens, payload_size, checksum = struct.unpack_from(
        _HEADER, content
    )
    ids = decompress_ids(content[-payload_size:], num_tokens).astype(
        ID_TYPE, copy=False
    )
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError(
            f"The block in {place} decodes to other ids than were written."
        )
    return (
        np.frombuffer(
            content, _DOCUMENT_TABLE_DTYPE, num_documents, struct.calcsize(_HEADER)
        ),
        ids,
    )


def _with_checksum(content: bytes) -> bytes:
    return content + zlib.crc32(content).to_bytes(4, "little")
