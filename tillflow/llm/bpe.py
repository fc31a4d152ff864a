"""Byte-level BPE: text to token ids and back, with tiktoken.

A rank file (one base64 token and its rank per line) and a split pattern
define the tokenizer.  The driver reads the file once and broadcasts its
bytes (a vocabulary, well under a few MB), so executors need no copy.

Long texts are cut before encoding at places where no match of the split
pattern can reach across, which bounds the memory of one call and leaves
the ids as they are: a match never runs from a non-space character into
a space, and the pattern looks ahead from white space only.

Null texts give null ids, empty texts an empty array; decoding returns
the raw bytes, which need not be valid UTF-8 for an arbitrary id list.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# The split pattern of the common 50k byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 100_000
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes, pattern: str):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """Cut ``text`` at safe places after at least ``size`` characters each."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class ByteBpe:
    """Column functions of one byte-level BPE vocabulary."""

    def __init__(self, spark: SparkSession, rank_path: str, pattern: str = SPLIT_PATTERN):
        with open(rank_path, "rb") as file:
            self._ranks = spark.sparkContext.broadcast(file.read())
        self._pattern = pattern

    def encode(self, text: Column) -> Column:
        """Token ids of a text column, without special tokens: array<int>."""
        ranks, pattern = self._ranks, self._pattern

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoding = _encoding(ranks.value, pattern)
            ids, ends = [np.zeros(0, np.int32)], np.zeros(len(texts) + 1, np.int32)
            for row, text in enumerate(texts):
                n = 0
                if text.is_valid:
                    for chunk in safe_chunks(text.as_py()):
                        ids.append(encoding.encode_to_numpy(chunk, disallowed_special=()).astype(np.int32))
                        n += len(ids[-1])
                ends[row + 1] = ends[row] + n
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)), mask=texts.is_null())

        # Spark may repeat a deterministic function wherever its result is used, such as inside decode.
        return encode.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that a column of token ids stands for: binary."""
        ranks, pattern = self._ranks, self._pattern

        @arrow_udf("binary")
        def decode(lists: pa.Array) -> pa.Array:
            encoding = _encoding(ranks.value, pattern)
            return pa.array(
                [encoding.decode_bytes(ids.values.to_pylist()) if ids.is_valid else None for ids in lists], pa.binary()
            )

        return decode(ids)
