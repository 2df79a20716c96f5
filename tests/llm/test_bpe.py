import json
import random
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfgap.llm import queries, tokenizing
from shelfgap.llm.bpe import decode_documents, encode_documents
from shelfgap.llm.merge_tree import MergeTable
from shelfgap.llm.ragged import Ragged
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_prose,
    sha256,
)


def generate_edge_case_texts(count):
    rng = random.Random(3)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\u00a0\u2003\u3000\u200b",
        " ",
        "  ",
        "the",
        "THE",
        "'s",
        "'LL",
        "1",
        "²",
        "...",
        "é",
    ]
    fragments += [
        "e\u0301",
        "\u0301",
        "Σ",
        "İ",
        "à",
        "😀",
        "漢",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "aaa",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(count)]


@pytest.mark.parametrize("word_count", [5, 300], ids=["word by word", "as a forest"])
def test_merge_table_merges_leftmost_lowest_rank_pair_first(word_count):
    rng = random.Random(4)
    for _ in range(60):
        pairs = rng.sample(
            [(left, right) for left in range(5) for right in range(5)], 12
        )
        merges = {pair: (rank, rng.randrange(5)) for rank, pair in enumerate(pairs)}
        words = [
            rng.choices(range(5), k=rng.randint(0, rng.choice([4, 40])))
            for _ in range(word_count)
        ]
        input_tokens = Ragged.of_lengths(np.concatenate(words), [*map(len, words)])
        for word in words:
            while candidates := [
                (merges[pair], pos)
                for pos, pair in enumerate(zip(word, word[1:]))
                if pair in merges
            ]:
                (_, merged), pos = min(candidates)
                word[pos : pos + 2] = [merged]
        tokens = MergeTable(
            [(*pair, merged) for pair, (_, merged) in merges.items()]
        ).apply(input_tokens)
        assert [word.tolist() for word in tokens.rows()] == words


def test_chunked_encoding_matches_full_text_encoding_on_cache_overflow(
    byte_tokenizer, monkeypatch
):
    monkeypatch.setattr(tokenizing, "CACHED_CHUNKS", 50)
    monkeypatch.setattr(tokenizing, "MISSES_PER_RESET", 400)
    texts = generate_edge_case_texts(3000)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    encoder = tokenizing.CachedEncoder(
        tokenizing.library_id_encoder(Path(byte_tokenizer).read_text())
    )
    actual = [
        ids.tolist()
        for batch in batched(texts, 20)
        for ids in encoder.encode(pa.array(batch)).rows()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert len(encoder.memory) <= 50


@pytest.mark.parametrize("fixture", ["word_tokenizer", "byte_tokenizer"])
def test_ids_and_decoded_texts_match_reference_tokenizer(spark, request, fixture):
    tokenizer_path = request.getfixturevalue(fixture)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = [
        *enumerate(
            [
                *generate_edge_case_texts(1500),
                "ab" * 40_000,
                generate_prose(random.Random(5), 400_000),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    encoded = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in normalize_rows(rows)
    ]
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    actual = encode_documents(
        make_documents_df(spark, rows), tokenizer_path, with_decoded=True
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_byte_level_encoding_round_trips(spark, byte_tokenizer):
    rows = [*enumerate(generate_edge_case_texts(200)), *EDGE_CASE_ROWS]
    encoded_df = encode_documents(make_documents_df(spark, rows), byte_tokenizer)
    assert_same_rows(
        decode_documents(encoded_df, byte_tokenizer).collect(), normalize_rows(rows)
    )


def test_decoding_skips_invalid_token_ids(spark, byte_tokenizer):
    rows = [(1, None), (2, [64, None, -1, 99_999, 65]), (3, [127]), (None, [64])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), byte_tokenizer
    )
    assert dict(decoded_df.collect()) == {1: "", 2: "ab", 3: "�"}


def test_empty_input_returns_no_rows(no_documents, word_tokenizer):
    assert (
        decode_documents(
            encode_documents(no_documents, word_tokenizer), word_tokenizer
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "part, option", [("pre_tokenizer", "add_prefix_space"), ("model", "ignore_merges")]
)
def test_rejects_unsupported_tokenizers(
    no_documents, byte_tokenizer, tmp_path, part, option
):
    config = json.loads(Path(byte_tokenizer).read_text())
    config[part][option] = True
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported"):
        encode_documents(no_documents, str(tmp_path / "changed.json"))


def test_token_round_trip_matches_reference_tokenizer(
    spark, data_dir, standard_texts, word_tokenizer
):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in standard_texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(queries.token_round_trip(spark, data_dir).collect(), expected)
