"""Ranked search, spelling variants and repeated word windows against brute force."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickscope.llm import fm_index, ranked_search, repeated_windows, spelling_variants

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def ranked(docs, items, k):
    counts = {i: Counter(TERM.findall(lower_ascii(text))) for i, text in docs}
    lengths = {i: c.total() for i, c in counts.items()}
    n_docs, all_terms = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    df = Counter(term for c in counts.values() for term in c)
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 75 + 25 * lengths[i] * n_docs // all_terms if all_terms else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in TERM.findall(lower_ascii(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("k,at_once", [(3, 1000), (20, 2)])
def test_ranked_search_matches_brute_force(spark, documents, monkeypatch, k, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    items = [(1, "one two ONE café"), (2, "word5 word6 word7, tail"), (3, None), (4, "absent"), (5, "x" * 5000), (6, "你好 end long3")]
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    docs = [(row.doc_id, row.text) for row in documents.collect()]
    found = ranked_search.top_documents(spark, documents, queries, k=k)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, k))


def test_ranked_search_over_many_ties_and_random_texts(spark):
    rng = random.Random(5)
    vocabulary = [f"t{int(rng.paretovariate(0.6))}" for _ in range(400)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))) for i in range(600)]
    docs += [(1000 + i, docs[7][1]) for i in range(50)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(25)]
    found = ranked_search.top_documents(spark, spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, 20))


def variants(counts):
    near, by_mask = defaultdict(set), defaultdict(list)
    for word in counts:
        for i in range(len(word)):
            by_mask[word[:i], word[i + 1:]].append(word)
            shorter = word[:i] + word[i + 1:]
            if shorter in counts:
                near[word].add(shorter)
                near[shorter].add(word)
    for words in by_mask.values():
        for word in words:
            near[word].update(w for w in words if w != word)
    best = {w: min(c, key=lambda x: (-counts[x], x)) for w, c in near.items() if c}
    form = {w: b for w, b in best.items() if counts[b] >= 10 * counts[w]}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        yield word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))


@pytest.mark.parametrize("per_state", [1 << 14, 3])
def test_spelling_variants_match_brute_force(spark, monkeypatch, per_state):
    monkeypatch.setattr(spelling_variants, "WORDS_PER_STATE", per_state)
    rng = random.Random(1)
    words = {"".join(rng.choice("abÿ") for _ in range(rng.randint(7, 11))) for _ in range(1500)}
    counts = {word: int(10 ** (rng.random() * 5)) + 1 for word in sorted(words)}
    found = spelling_variants.spelling_variants(spark, spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(variants(counts), key=repr)


def test_word_counts(spark):
    long = "z" * 3_000_000
    texts = ["Façades-ÀNGSTROM façades", "facades abcdefg ABCDEFG abcdef abcdef", None, "", "abcdefg你abcdefg", long, long]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, word int")
    assert dict(spelling_variants.word_counts(docs).collect()) == {"façades": 2, "abcdefg": 4, long: 2}


def without_windows(docs, width):
    first, words = {}, {i: (text or "").encode().split() for i, text in docs}
    for i, own in words.items():
        for a in range(len(own) - width + 1):
            window = tuple(own[a:a + width])
            first[window] = min(first.get(window, i), i)
    for i, own in words.items():
        gone = np.zeros(len(own), bool)
        for a in range(len(own) - width + 1):
            if first[tuple(own[a:a + width])] < i:
                gone[a:a + width] = True
        yield i, len(own), int(gone.sum()), " ".join(word.decode() for word, g in zip(own, gone, strict=True) if not g)


def removed(found):
    return sorted((r.doc_id, r.n_words, sum(s.stop - s.start for s in r.spans), r.kept) for r in found.collect())


@pytest.mark.parametrize("width,per_shingle", [(20, 4096), (20, 2), (5, 3)])
def test_repeated_windows_match_brute_force(spark, width, per_shingle):
    rng = random.Random(3)

    def word():
        return rng.choice("abcdefgh") + str(rng.randint(0, 30))

    common, docs = [word() for _ in range(200)], []
    for i in range(250):
        parts = []
        for _ in range(rng.randint(0, 5)):
            start = rng.randint(0, 150)
            parts += rng.choice([common[start:start + rng.randint(1, 50)], ["z", "z", "y"] * rng.randint(1, 30), [word() for _ in range(9)]])
        docs.append((i * 7 % 251, " ".join(parts) if parts else None))
    found = repeated_windows.repeated_windows(spark, spark.createDataFrame(docs, "doc_id long, text string").repartition(3), width=width,
                                              segments_per_shingle=per_shingle)
    assert removed(found) == sorted(without_windows(docs, width))


def test_repeated_windows_of_odd_rows(spark, documents):
    docs = [(row.doc_id, row.text) for row in documents.collect()]
    assert removed(repeated_windows.repeated_windows(spark, documents)) == sorted(without_windows(docs, 50))


def test_rows_that_share_an_id_or_lack_one(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (1, text + " more"), (None, text), (2, text), (2, "x " + text)], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.n_words, [tuple(s) for s in r.spans]) for r in repeated_windows.repeated_windows(spark, docs).collect()))
    assert found == [(0, 60, []), (1, 60, []), (1, 60, []), (1, 61, []), (2, 60, [(0, 60)]), (2, 61, [(1, 61)])]


@pytest.mark.parametrize("width", [1, 2, 4])
def test_index_finds_windows_of_smaller_owners(width):
    rng = np.random.default_rng(2)
    texts, owners = [rng.integers(0, 3, rng.integers(width, 15)) for _ in range(30)], rng.integers(0, 20, 30)
    seen = {}
    for text, owner in zip(texts, owners, strict=True):
        for i in range(len(text) - width + 1):
            window = tuple(text[i:i + width])
            seen[window] = min(seen.get(window, owner), owner)
    expected = [(n, i) for n, text in enumerate(texts) for i in range(len(text) - width + 1) if seen[tuple(text[i:i + width])] < owners[n]]
    index = fm_index.FMIndex(texts, owners)
    lengths = np.array([len(text) for text in texts])
    found = index.matched_windows(index.starts, index.starts + lengths - width, owners, width)
    assert sorted((n, i - index.starts[n]) for n, a, b in zip(*found, strict=True) for i in range(a, b + 1)) == expected
