"""Byte-pair encoding (BPE) and decoding from a tokenizer file, using segment trees for merges (``merge_tree``).

Normalization and pre-tokenization come from the tokenizer file; merging and decoding happen here. No shuffle is needed.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfgap.llm.corpus import select_exact_columns, select_texts
from shelfgap.llm.merge_tree import MergeTable
from shelfgap.llm.ragged import Ragged
from shelfgap.llm.tasks import Batches, map_partitions, map_texts
from shelfgap.llm.tokenizing import (
    byte_alphabet,
    load_tokenizer,
    merge_pairs,
    broadcast_tokenizer,
    get_worker_encoder,
)


def encode_documents(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row and return its ``doc_id`` and token ``ids``. Empty or null text yields no tokens.

    No special tokens are added, but any that appear literally in the text map to their ids. If ``with_decoded``
    is set, the ids are also decoded in the same pass and returned as ``decoded``.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    _validate_model(definition.value)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = (
            get_worker_encoder(BytePairEncoder, definition.value)
            .encode(batch["text"])
            .to_list_array()
        )
        columns = {"doc_id": batch["doc_id"], "ids": ids}
        return (
            columns | {"decoded": _get_worker_decoder(definition.value)(ids)}
            if with_decoded
            else columns
        )

    return map_texts(
        select_texts(docs),
        encode_batch,
        "doc_id long, ids array<int>" + ", decoded string" * with_decoded,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    definition = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_file)
    _validate_model(definition.value)

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _get_worker_decoder(definition.value)(batch["ids"]),
                }
            )

    ids_df = (
        select_exact_columns(encoded_df, "doc_id", "ids")
        .selectExpr("bigint(doc_id)", "ids")
        .dropna(subset="doc_id")
    )
    return map_partitions(ids_df, decode_partition, "doc_id long, text string")


class BytePairEncoder:
    """Encodes text to token ids, matching the output of the tokenizers library."""

    def __init__(self, definition: str):
        model = _validate_model(definition)
        tokenizer = load_tokenizer(definition)
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.merges = MergeTable(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs(model)
            ]
        )
        # Map each code point to its (word-internal, word-final) token ids; -1 means out of vocabulary.
        chars = map(chr, range(max(ord(token[0]) for token in vocab) + 2))
        self.letter_ids = np.array(
            [(vocab.get(char, -1), vocab.get(char + word_suffix, -1)) for char in chars]
        )
        self.added = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        self.added_pattern = re.compile(f"({longest_first or '(?!)'})")

    def __call__(self, chunks: list[str]) -> Ragged:
        words, chunk_offsets, added_ids = [], [0], {}
        for chunk in chunks:
            for i, part in enumerate(self.added_pattern.split(chunk)):
                if i % 2:
                    # Represent an added token as a single-symbol placeholder word.
                    added_ids[len(words)] = self.added[part]
                    words.append(part[0])
                else:
                    normalized = (
                        self.normalizer.normalize_str(part) if self.normalizer else part
                    )
                    words += [
                        word for word, _ in self.splitter.pre_tokenize_str(normalized)
                    ]
            chunk_offsets.append(len(words))

        code_points = Ragged.of_lengths(
            np.frombuffer("".join(words).encode("utf-32-le"), "<i4"), [*map(len, words)]
        )
        is_word_end = np.zeros(len(code_points.values), int)
        is_word_end[code_points.offsets[1:] - 1] = 1
        symbols = self.letter_ids[
            np.minimum(code_points.values, len(self.letter_ids) - 1), is_word_end
        ]
        symbols[code_points.offsets[list(added_ids)]] = list(added_ids.values())
        tokens = self.merges.apply(
            Ragged(symbols, code_points.offsets).where(symbols >= 0)
        )
        return Ragged(tokens.values, tokens.offsets[chunk_offsets])


class Decoder:
    """Decodes token id lists to text. Byte-level tokens are concatenated as bytes; others are joined with spaces."""

    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        tokens = [
            tokenizer.id_to_token(token_id)
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        ]
        self.is_byte_level = tokenizer.decoder is not None
        if self.is_byte_level:
            alphabet = byte_alphabet()
            tokens = [
                bytes(map(alphabet.get, t)) if t and alphabet.keys() >= set(t) else t
                for t in tokens
            ]
        self.tokens = pa.array([*tokens, None], pa.binary())
        self.is_known = self.tokens.is_valid().to_numpy(zero_copy_only=False)

    def __call__(self, id_lists: pa.ListArray) -> pa.StringArray:
        flat_ids = (
            id_lists.flatten().fill_null(-1).to_numpy().clip(-1, len(self.tokens) - 1)
        )
        ids = Ragged.of_lengths(
            flat_ids, id_lists.value_lengths().fill_null(0).to_numpy()
        ).where(self.is_known[flat_ids])
        tokens = Ragged(self.tokens.take(ids.values), ids.offsets).to_list_array()
        joined = pc.binary_join(tokens, b"" if self.is_byte_level else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


@lru_cache(maxsize=1)
def _get_worker_decoder(definition: str) -> Decoder:
    return Decoder(definition)


def _validate_model(definition: str) -> dict:
    config = json.loads(definition)
    model = config["model"]
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag
        for flag in ("single_word", "lstrip", "rstrip")
        for t in config["added_tokens"]
        if t[flag]
    ]
    if model.get("type") != "BPE" or not config["pre_tokenizer"]:
        unsupported.append("anything but BPE over split words")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    if unsupported:
        raise ValueError(f"Not supported in a tokenizer file: {', '.join(unsupported)}")
    return model
