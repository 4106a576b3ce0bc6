"""Byte-level BPE encoding and decoding of a corpus, in one pass each and without a shuffle.

The state machines in ``llm.transducers`` are broadcast empty. Each worker lazily populates its own
copy as it processes new text, and reuses it across tasks.
"""

import base64
import os
import re
from array import array
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import DataFrame

from rostermend.llm.corpus import pack, unpack, to_utf8_bytes
from rostermend.llm.transducers import BpeTransducer, StreamingDecoder
from rostermend.llm.workers import apply_arrow_udf, share

# Pre-tokenization pattern used by the published 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Letters and digits assigned after Unicode 16.0, the version tiktoken uses to split text.
_NEWER_CHARACTERS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD"
    r"\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    r"\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    r"\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
# The first character class is a fast path that lets common alphabets skip the long lookbehind.
_NEWER_CHARACTER = re.compile(rf"[^\x00-\u0557](?<=[{_NEWER_CHARACTERS}])")
_UNASSIGNED = "\uffff"

_MAX_CACHED_PIECES = 340_000
_MAX_CACHED_PIECE_LENGTH = 64


def read_ranks(
    name: str = MULTILINGUAL_RANKS, folder: str | None = None
) -> dict[bytes, int]:
    """Read a vocabulary file with a base64 token and its rank on each line.

    The file is read only on the driver. ``folder`` defaults to the ``TOKENIZER_DIR`` environment
    variable.
    """
    lines = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    entries = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each full ``text`` into ``token_ids``, encoding each pattern match separately.

    There are no special tokens. Null or empty text produces no tokens, and invalid UTF-8 is read as
    U+FFFD. Runtime is linear in the text length, even for a single very long word. Rows are encoded
    independently, so ids and duplicates have no effect and empty input gives empty output. An
    existing ``token_ids`` column is replaced. The pattern's letters and digits follow Unicode 16.0.
    """
    encoder = share(docs.sparkSession, _TextEncoder(ranks, pattern))
    token_ids = apply_arrow_udf(
        lambda text: encoder.value.encode(text), "array<int>", to_utf8_bytes()
    )
    return docs.withColumn("token_ids", token_ids)


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any existing column of that name.

    A null array decodes to an empty string. Null ids, unknown ids and invalid UTF-8 become U+FFFD.
    """
    decoder = share(df.sparkSession, StreamingDecoder(ranks))
    decoded = apply_arrow_udf(
        lambda ids: "".join(decoder.value.stream(ids or ())), "string", "token_ids"
    )
    return df.withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
    codec = share(
        docs.sparkSession, (_TextEncoder(ranks, pattern), StreamingDecoder(ranks))
    )

    def encode_and_decode(text: bytes) -> tuple:
        encoder, decoder = codec.value
        token_ids = encoder.encode(text)
        return token_ids, "".join(decoder.stream(token_ids.tolist()))

    result = apply_arrow_udf(
        encode_and_decode, "token_ids array<int>, decoded string", to_utf8_bytes()
    ).alias("both")
    return unpack(pack(docs, result).select("row", "both.*"), "token_ids", "decoded")


class _TextEncoder(dict):
    """BPE encoder that caches the packed token ids of recent pieces, since most words repeat often."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        super().__init__()
        self._transducer = BpeTransducer(ranks)
        self._splitter = regex.compile(pattern)
        if self._splitter.groups:
            raise ValueError("the split pattern must not have capturing groups")

    def encode(self, text: bytes) -> np.ndarray:
        pieces = self._split(text.decode(errors="replace"))
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_CHARACTER.search(text):
            return self._splitter.findall(text, concurrent=False)
        matches = self._splitter.finditer(_NEWER_CHARACTER.sub(_UNASSIGNED, text))
        return [text[match.start() : match.end()] for match in matches]

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self._transducer.encode(piece.encode())).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed
