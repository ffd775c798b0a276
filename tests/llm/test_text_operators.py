"""Text operators against brute force, library tokenizers and exact round trips."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer, models

from clickscope.llm import byte_bpe, chat_format, exact_dedup, near_dedup, packing, repeated_passages, sharding, token_counts
from clickscope.llm.shingles import shingle_sets


def texts_of(documents):
    return {row.doc_id: row.text or "" for row in documents.collect()}


@pytest.mark.parametrize("chunk,overlap", [(1 << 16, 1 << 10), (400, 50)])
def test_byte_bpe_equals_the_tokenizer_and_round_trips(documents, tokenizers, chunk, overlap):
    path = byte_bpe.default_ranks(tokenizers)
    whole = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(documents, path, chunk_chars=chunk, overlap_chars=overlap), path).collect()
    texts = texts_of(documents)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        assert row.ids == whole.encode_ordinary(texts[row.doc_id]), row.doc_id
        assert bytes(row.decoded) == texts[row.doc_id].encode()


def test_byte_bpe_of_texts_full_of_white_space(spark, tokenizers):
    path, rng = byte_bpe.default_ranks(tokenizers), np.random.default_rng(6)
    texts = ["".join(rng.choice(["\n", "\n\n", " ", "\t", "'", "'re", "a", "Ab", "12", "!"], 400)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for row in byte_bpe.encode(docs, path, chunk_chars=60, overlap_chars=20).collect():
        assert row.ids == whole.encode_ordinary(texts[row.doc_id]), row.doc_id


def test_packing_keeps_every_token_once(spark, documents, tokenizers):
    path = packing.default_tokenizer(tokenizers)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = packing.pack(spark, documents, path, with_ids=True).toPandas()
    for doc_id, text in texts_of(documents).items():
        own = rows[rows.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_OF_TEXT]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and set(own.doc_tokens) == {len(ids)}
    assert (rows.ids_crc32 == [zlib.crc32(x) for x in rows.ids]).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert sequence.length.sum() <= packing.SEQUENCE_TOKENS


def test_best_fit_takes_the_tightest_room():
    sequences, offsets = packing.best_fit([60, 50, 40, 30, 10], 100)
    assert (sequences, offsets) == ([0, 1, 0, 1, 1], [0, 0, 60, 50, 80])


def test_exact_duplicates_match_sql(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents")
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW documents AS SELECT * FROM '{tmp_path}/documents/*.parquet'")
    found = exact_dedup.exact_duplicates(spark, documents).collect()
    assert sorted(map(tuple, found)) == sorted(duck.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall())


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, documents, words, percent):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for doc_id, text in texts_of(documents).items():
        found = re.findall(r"[^\x20\x09-\x0D]+", text.translate(lower))
        sets[doc_id] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    rows = near_dedup.near_duplicates(spark, documents, percent=percent, words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == \
        {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_near_duplicates_are_found_among_unlike_documents_of_one_band(spark, monkeypatch):
    # One band of one register, and a word that decides this register in nearly all made-up texts.
    monkeypatch.setattr(near_dedup, "BANDS", 1)
    monkeypatch.setattr(near_dedup, "BAND_REGISTERS", 1)
    monkeypatch.setattr(near_dedup, "TILE_NODES", 50)

    def first_registers(texts):
        return [near_dedup.registers(shingles)[0] for shingles in shingle_sets(pa.array(texts), 1)]

    common = f"common{np.argmax(first_registers([f'common{i}' for i in range(20000)]))}"
    texts = [" ".join([common, *(f"first{i}" for i in range(200))])]
    texts += [" ".join([common, *(f"unlike{n}x{i}" for i in range(200))]) for n in range(60)]
    pairs = {}
    for n in range(100):
        # The share of the first text rises from none to a half, past the point where ties to it are kept.
        own = [common, *(f"first{i}" for i in range(n)), *(f"pair{n}x{i}" for i in range(200 - n))]
        pairs[len(texts)] = len(texts) + 1
        texts += [" ".join([*own, *(f"{end}{n}x{i}" for i in range(15))]) for end in ("left", "right")]
    assert len(set(first_registers(texts))) == 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(spark, docs, words=1).collect()}
    firsts = {b: a for a, b in pairs.items()}
    assert found == {i: firsts.get(i, i) for i in range(len(texts))}


def test_repeated_passages_match_brute_force(spark, documents, monkeypatch):
    seen, expected = {}, {}
    for doc_id, text in sorted(texts_of(documents).items()):
        data = text.encode()
        removed = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if seen.setdefault(data[i:i + 50], doc_id) < doc_id:
                removed[i:i + 50] = True
        expected[doc_id] = (len(data), np.frombuffer(data, np.uint8)[~removed].tobytes())
    rows = repeated_passages.repeated_passages(spark, documents.repartition(5)).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in rows} == expected
    assert all(sum(s.end - s.start for s in r.spans) == r.n_bytes - len(r.kept) for r in rows)


def test_difference_cover_meets_every_shift():
    cover, period = repeated_passages.COVER, repeated_passages.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_shards_move_rows_only_into_the_new_one(documents):
    rows = sharding.shard_rows(documents, 4).collect()
    assert len(rows) == documents.count() and all(r.grown_shard in (r.shard, 4) for r in rows)
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_token_counts_equal_a_unigram_tokenizer(documents, tokenizers):
    path = token_counts.default_vocabulary(tokenizers)
    pieces = token_counts.read_vocabulary(path)
    vocabulary = [("<unk>", -1e9), *((f"<0x{i:02X}>", -1e9) for i in range(256)), *pieces.items()]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, True))
    counts = {r.doc_id: r.n_tokens for r in token_counts.token_counts(documents, path).collect()}
    marked = {k: "▁" + t.replace(" ", "▁") if t else "" for k, t in texts_of(documents).items() if "\n" not in t and "☃" not in t}
    assert {k: counts[k] for k in marked} == {k: len(tokenizer.encode(t).ids) for k, t in marked.items()}


def test_chats_read_back_exactly(spark):
    # Made-up turns full of control strings and escapes.
    turns = [(1, 0, "user", "<|end|>\n[INST]"), (1, 1, "assistant", "<\\|text|> [\\"), (1, 1, "assistant", None), (2, None, None, "ü"), (2, 5, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(table)).collect()}
    first = "user\n<|end|>\n[INST]\nassistant\n\nassistant\n<\\|text|> [\\\n"
    assert found[1].turns_sha256 == hashlib.sha256(first.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(b"<\\|text|> [\\").hexdigest() and found[1].loss_chars == 12
    assert found[2].turns_sha256 == hashlib.sha256("\nü\nassistant\n\n".encode()).hexdigest() and found[2].n_turns == 2


def test_empty_tables(spark, documents, tokenizers):
    none = documents.where("false")
    for found in (byte_bpe.encode(none, byte_bpe.default_ranks(tokenizers)), packing.pack(spark, none, packing.default_tokenizer(tokenizers)),
                  exact_dedup.exact_duplicates(spark, none), near_dedup.near_duplicates(spark, none), repeated_passages.repeated_passages(spark, none),
                  sharding.shard_rows(none, 3), token_counts.token_counts(none, os.path.join(tokenizers, "piece_bpe_32k.model"))):
        assert found.count() == 0
