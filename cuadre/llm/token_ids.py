"""Storage format for token ids: one binary value of little-endian unsigned 32-bit integers.

Training code memory-maps this layout, and Spark can hash it, get its length and concatenate it
without unpacking it.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.llm.texts import to_list_array, utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> Path:
    """Return the path of ``filename`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(folder, filename)


def id_lists(packed: pa.Array) -> pa.Array:
    """Decode binary values into lists of token ids; nulls become empty lists."""
    data, lengths = utf8_bytes(packed.fill_null(b""))
    if (lengths % TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError("a value does not hold whole 32-bit ids")
    return to_list_array(
        data.view(TOKEN_ID_DTYPE).astype(np.int64), lengths // TOKEN_ID_DTYPE.itemsize
    )


def unpack_ids(column: Column | str) -> Column:
    """Decode a binary column of token ids into an ``array<bigint>``."""
    return F.arrow_udf(id_lists, "array<bigint>")(column)
