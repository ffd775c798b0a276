"""The corpus queries over a stored table: every digest and count against plain Python."""

import hashlib
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from clickscope.llm import byte_bpe, packing, queries


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture
def folder(documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


@pytest.fixture
def texts(documents):
    return {row.doc_id: (row.text or "").encode() for row in documents.collect()}


def found(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def without_repeats(texts, length):
    """Per document: its bytes, how many go, in how many runs, and a digest of the rest."""
    first = {}
    for i in sorted(texts):
        for a in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][a:a + length], i)
    for i, data in texts.items():
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - length + 1):
            if first[data[a:a + length]] < i:
                gone[a:a + length] = True
        runs = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
        yield i, len(data), int(gone.sum()), int(runs), sha256(np.frombuffer(data, np.uint8)[~gone].tobytes())


def jump(key, shards):
    """One key's shard, by the published loop."""
    key, shard, following = key % 2**64, -1, 0
    while following < shards:
        shard = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_encoded_documents(spark, folder, texts):
    whole = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(byte_bpe.default_ranks()), special_tokens={})
    ids = {i: whole.encode_ordinary(data.decode()) for i, data in texts.items()}
    expected = [(i, len(ids[i]), sha256(" ".join(map(str, ids[i])).encode()), sha256(data)) for i, data in texts.items()]
    assert found(queries.encoded_documents(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected)


def test_packed_documents(spark, folder, texts):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    tokenizer.encode_special_tokens = True
    ids = {i: np.array([*tokenizer.encode(data.decode(), add_special_tokens=False).ids, 2], "<u4") for i, data in texts.items()}
    pieces = queries.packed_documents(spark, folder).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() == len(ids[i])
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[i][a:a + n].tobytes()) for a, n in zip(own.start, own.length, strict=True)]
    assert set(pieces.doc_id) == set(texts)
    ends = pieces.assign(end=pieces.offset + pieces.length).groupby("sequence_id").agg({"length": "sum", "end": "max"})
    assert (ends.length == ends.end).all() and ends.end.max() <= 4096


def test_documents_without_repeats(spark, folder, texts):
    got = found(queries.documents_without_repeats(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == sorted(without_repeats(texts, 50))


def test_sharded_documents(spark, folder, texts, documents):
    keys = {row.doc_id: row.key for row in documents.selectExpr("doc_id", "xxhash64(doc_id) AS key").collect()}
    expected = [(i, len(data) + 1, zlib.crc32(data), "key", jump(keys[i], 8), jump(keys[i], 9)) for i, data in texts.items()]
    rows = queries.sharded_documents(spark, folder)
    assert found(rows, "doc_id", "size", "text_crc32", "law", "shard", "grown_shard") == sorted(expected)
    for _, own in rows.toPandas().groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))


def test_toxicity_of_documents(spark, folder, texts):
    # Made-up labels: they only have to be read, not to make sense.
    spark.createDataFrame([(i, i % 2) for i in texts], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity_of_documents(spark, folder).collect()
    assert sorted((r.doc_id, r.held_out) for r in rows) == sorted((i, zlib.crc32(str(i).encode()) % 3 == 1) for i in texts)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)


def test_documents_without_repeated_windows(spark, folder, texts):
    first, words = {}, {i: data.split() for i, data in texts.items()}
    for i in sorted(words):
        for a in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][a:a + 50]), i)
    expected = []
    for i, own in words.items():
        gone = {b for a in range(len(own) - 49) if first[tuple(own[a:a + 50])] < i for b in range(a, a + 50)}
        expected.append((i, len(own), len(gone), sha256(b" ".join(w for b, w in enumerate(own) if b not in gone))))
    got = found(queries.documents_without_repeated_windows(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256")
    assert got == sorted(expected)
