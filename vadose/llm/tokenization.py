"""Encode texts to token ids and decode them with a public BPE vocabulary, without a shuffle.

Ids are stored in ``token_ids``, a binary column of little-endian unsigned 32-bit integers, which is the format that
training loaders memory-map. ``tokenizer_path`` points to a ``tokenizers`` JSON file on the machine that submits the
job; its lookup tables are serialized with the tasks.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from vadose.llm.batches import to_binary_array, flatten_to_bytes, with_computed_columns
from vadose.llm.bpe import ID_TYPE, BytePairCodec
from vadose.llm.documents import text_or_empty


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``. A null or empty text has no tokens; a special token encodes to one id."""
    codec = BytePairCodec(tokenizer_path)

    def encode(texts: pa.Array) -> tuple:
        ids, offsets = codec.encode(texts)
        return np.diff(offsets), to_binary_array(ids, offsets)

    return with_computed_columns(
        docs, text_or_empty(), encode, "n_tokens long, token_ids binary"
    )


def decode_ids(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``. Null decodes to an empty string, and a partial character to U+FFFD."""
    codec = BytePairCodec(tokenizer_path)

    def decode(packed_ids: pa.Array) -> tuple:
        data, offsets = flatten_to_bytes(packed_ids)
        return (codec.decode(data.view(ID_TYPE), offsets // ID_TYPE.itemsize),)

    return with_computed_columns(
        encoded_df, coalesce("token_ids", lit(b"")), decode, "decoded string"
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one pass, to check what a vocabulary preserves of each text."""
    codec = BytePairCodec(tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> tuple:
        ids, offsets = codec.encode(texts)
        return (
            np.diff(offsets),
            to_binary_array(ids, offsets),
            codec.decode(ids, offsets),
        )

    return with_computed_columns(
        docs,
        text_or_empty(),
        encode_and_decode,
        "n_tokens long, token_ids binary, decoded string",
    )
