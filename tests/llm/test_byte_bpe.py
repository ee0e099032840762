"""Byte-level BPE against an independent tokenizer library, and its round trip."""

import os
import random

import pytest
import tiktoken

from bazaar.llm import byte_bpe, queries

ODD = [
    "", " ", "\n\n  x", "it's we'll I'd", "a" * 3000, "é" * 701, "  two  spaces ", "123 4567", "\x00\x1c\x1d\x85\u2028 x", "<|endoftext|>",
    "naïve café — 東京 😀😀", "\t\t\tif x:\r\n", "don\u2019t", "²³ ⅷ ٣", "zqxjkv" * 40, "\u00a0\u3000 end ",
]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks(queries.rank_file())


def test_ids_equal_the_library(ranks):
    own = byte_bpe.Tokenizer(ranks)
    other = tiktoken.Encoding("other", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    mixed = ["".join(rng.choice("ab thE'rs\n é9.-–ñ\tß😀") for _ in range(rng.randrange(200))) for _ in range(300)]
    for text in ODD + mixed:
        ids = own.encode(text)
        assert ids == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_perfect_hash_has_no_spare_slots(ranks):
    table = byte_bpe.PerfectHash(ranks)
    assert len(table.keys) == len(ranks) and all(table.get(k) == v for k, v in ranks.items())
    assert table.get(b"not a token at all") == -1
    assert byte_bpe.PerfectHash({}).get(b"x") == -1


def test_columns(spark, ranks):
    df = spark.createDataFrame([(1, None, "old"), (2, "it's", "old"), (2, "it's", None)], "doc_id long, text string, ids string")
    out = byte_bpe.decode(byte_bpe.encode(df, ranks), ranks)
    assert out.columns == ["doc_id", "text", "ids", "decoded"]
    assert [(r.doc_id, bytes(r.decoded)) for r in out.orderBy("doc_id").collect()] == [(1, b""), (2, b"it's"), (2, b"it's")]
    assert byte_bpe.encode(df.limit(0), ranks).count() == 0


def test_whole_table(spark, tables_root):
    out = queries.token_digests(spark, os.path.join(tables_root, "sf0.001"))
    docs = spark.read.parquet(os.path.join(tables_root, "sf0.001", "documents.parquet"))
    bad = out.join(docs, "doc_id").where("decoded_sha256 != sha2(cast(coalesce(text, '') as binary), 256)")
    assert out.count() == docs.count() and bad.count() == 0
