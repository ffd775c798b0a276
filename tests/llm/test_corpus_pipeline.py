"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline


def documents_of(spark, rows):
    return spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")


def rows_of(docs):
    return sorted((r.doc_id, r.text, r.n_chars) for r in docs.collect())


def test_rows_that_share_an_id_are_decided_one_by_one(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(40)) for name in ("first", "second", "third"))
    docs = documents_of(spark, [(1, first), (2, first), (2, second), (3, third), (3, third)])
    expected = [(i, text, len(text)) for i, text in ((1, first), (2, second), (3, third))]
    assert rows_of(corpus_pipeline.drop_exact_duplicates(spark, docs, "")) == expected
    assert rows_of(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == expected

    docs = documents_of(spark, [(1, first), (2, first + "|one"), (2, first + "|two"), (2, second)])
    found = rows_of(corpus_pipeline.cut_repeated_passages(spark, docs, ""))
    # The bar repeats too: it ends a passage that both texts of id 2 have.
    assert found == [(1, first, len(first)), (2, second, len(second)), (2, "two", 3), (2, "|one", 4)]


def test_cuts_drop_split_characters_but_no_replacement_characters(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    # é and è share their first byte, é and ũ their last; the replacement characters are part of the made-up texts.
    docs = documents_of(spark, [(1, f"é{passage}é"), (2, f"\ufffdũ{passage}è\ufffd end")])
    assert rows_of(corpus_pipeline.cut_repeated_passages(spark, docs, ""))[1] == (2, "\ufffd\ufffd end", 6)
