"""Batch tokenization that encodes each distinct word only once.

The supported tokenizers never merge a word with its trailing whitespace. Splitting at these boundaries yields chunks
whose concatenated tokens exactly match those of the full text, and most chunks are repeats that can be cached.
"""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfgap.llm.ragged import Ragged

# Per-worker cache limits: number of chunks, and chunk length in characters.
CACHED_CHUNKS = 600_000
MAX_CACHED_CHUNK_LENGTH = 40
# Frequent chunks appear early, so a full cache accepts no new entries. It is cleared after this many misses.
MISSES_PER_RESET = 8 * CACHED_CHUNKS

# Pre-tokenization regex used by byte-level tokenizers.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Non-ASCII Unicode whitespace code points.
MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MULTIBYTE_SPACE_CODES = [
    int.from_bytes(chr(code_point).encode()) for code_point in MULTIBYTE_SPACES
]
_PROBE_CHUNKS = ["It's", " 2", "  cut,", "\n\nright.", "\n", ""]

# Maps each chunk to a list of 32-bit integers, such as token ids.
ChunkEncoder = Callable[[list[str]], Ragged]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise LookupError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition, whose size scales with the vocabulary, so executors don't need the file."""
    definition = Path(path).read_text(encoding="utf-8")
    encode = _make_encode_fn(definition)
    if [token for chunk in _PROBE_CHUNKS for token in encode(chunk)] != encode(
        "".join(_PROBE_CHUNKS)
    ):
        raise ValueError(
            f"The tokens of {path} reach across the ends of words, which isn't supported."
        )
    return spark.sparkContext.broadcast(definition)


def per_chunk_encoder(encode: Callable[[str], list[int]]) -> ChunkEncoder:
    """Build a batch encoder that calls ``encode`` on each chunk."""

    def encode_batch(chunks: list[str]) -> Ragged:
        encoded = pa.array(map(encode, chunks), pa.list_(pa.int32()))
        return Ragged(encoded.values.to_numpy(), encoded.offsets.to_numpy())

    return encode_batch


def library_id_encoder(definition: str) -> ChunkEncoder:
    """Build an encoder that returns the same token ids as the ``tokenizers`` library.

    Plain byte-level vocabularies use tiktoken as a fast path. This is limited to short Latin chunks without
    special tokens, where the two libraries' Unicode tables agree.
    """
    config = json.loads(definition)
    fallback_encode = _make_encode_fn(definition)
    if not _is_plain_byte_level(config):
        return per_chunk_encoder(fallback_encode)
    alphabet = byte_alphabet()
    added_tokens = [token["content"] for token in config["added_tokens"]]
    vocabulary = config["model"]["vocab"]
    ranks = {
        bytes(map(alphabet.get, text)): rank
        for text, rank in vocabulary.items()
        if text not in added_tokens
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
    added_token_guard = "".join(f"(?!.*{re.escape(text)})" for text in added_tokens)
    is_plain = re.compile(
        rf"(?s){added_token_guard}[\n -~\xa1-\u024f]{{,{MAX_CACHED_CHUNK_LENGTH}}}"
    ).fullmatch
    return per_chunk_encoder(
        lambda chunk: (
            encoding.encode_ordinary(chunk)
            if is_plain(chunk)
            else fallback_encode(chunk)
        )
    )


def byte_alphabet() -> dict[str, int]:
    """Map byte-level token characters to bytes. Printable Latin-1 bytes represent themselves; others use U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(unprintable)
    }


def merge_pairs(model: dict) -> list[list[str]]:
    """Return the model's BPE merge pairs in rank order. Older files store each pair as a single string."""
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _make_encode_fn(definition: str) -> Callable[[str], list[int]]:
    tokenizer = load_tokenizer(definition)
    return lambda chunk: tokenizer.encode(chunk, add_special_tokens=False).ids


def _is_plain_byte_level(parts: dict) -> bool:
    model = parts["model"]
    pre_tokenizer = parts["pre_tokenizer"] or {}
    has_options = any(
        value
        for name, value in model.items()
        if name not in ("type", "vocab", "merges")
    )
    uses_default_split = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        model.get("type") != "BPE"
        or has_options
        or parts["normalizer"]
        or not uses_default_split
    ):
        return False
    merged_ids = [model["vocab"][left + right] for left, right in merge_pairs(model)]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in parts["added_tokens"]
    }
    return merged_ids == sorted(set(merged_ids)) and len(regular_tokens) == 0x100 + len(
        merged_ids
    )


class Chunks(NamedTuple):
    """Dictionary-encoded chunks of each text: ``codes`` holds indices into ``distinct``."""

    codes: Ragged
    distinct: pa.StringArray


def split_chunks(texts: pa.Array) -> Chunks:
    """Split texts wherever ASCII whitespace follows a non-whitespace character."""
    data, offsets = Ragged.of_bytes(texts)
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(data)] = is_space[1:] > is_space[:-1]

    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    last_bytes = sum(
        data.take(after_multibyte - 1 - i, mode="clip").astype(np.int32) << 8 * i
        for i in range(3)
    )
    follows_space = np.isin(last_bytes, _MULTIBYTE_SPACE_CODES) | np.isin(
        last_bytes & 0xFFFF, _MULTIBYTE_SPACE_CODES
    )
    is_boundary[after_multibyte[follows_space]] = False

    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = Ragged(data, boundaries).to_binary_array().dictionary_encode()
    codes = Ragged(encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets))
    return Chunks(codes, encoded.dictionary.view(pa.string()))


class CachedEncoder:
    """An encoder that caches a bounded number of encoded chunks in ``memory``."""

    def __init__(self, encode_chunks: ChunkEncoder):
        self.encode_chunks, self.misses = encode_chunks, 0
        self.memory: dict[str, bytes] = {}

    def each(self, chunks: pa.StringArray) -> Ragged:
        """Encode each chunk, using cached results where available."""
        strings = chunks.to_numpy(zero_copy_only=False)
        cached = pa.array(map(self.memory.get, strings), pa.binary())
        uncached = strings[cached.is_null().to_numpy(zero_copy_only=False)].tolist()
        encoded = self.encode_chunks(uncached).to_binary_array()
        self._remember(uncached, encoded)
        packed = Ragged.of_bytes(
            pc.replace_with_mask(cached, cached.is_null(), encoded)
        )
        return Ragged(packed.values.view(np.int32), packed.offsets // 4)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text by concatenating the encodings of its chunks."""
        chunks = split_chunks(texts)
        per_chunk = self.each(chunks.distinct).take(chunks.codes.values)
        return Ragged(per_chunk.values, per_chunk.offsets[chunks.codes.offsets])

    def _remember(self, chunks: list[str], encoded: pa.BinaryArray) -> None:
        self.misses += len(chunks)
        if self.misses >= MISSES_PER_RESET:
            self.memory, self.misses = {}, 0
        to_cache = encoded[: CACHED_CHUNKS - len(self.memory)].to_numpy(
            zero_copy_only=False
        )
        self.memory.update(
            (chunk, packed)
            for chunk, packed in zip(chunks, to_cache)
            if len(chunk) <= MAX_CACHED_CHUNK_LENGTH
        )


@lru_cache(maxsize=1)
def get_worker_encoder(
    make: Callable[[str], ChunkEncoder], definition: str
) -> CachedEncoder:
    """Return an encoder whose cache persists across tasks on the same Python worker."""
    return CachedEncoder(make(definition))
