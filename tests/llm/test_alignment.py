"""Tokenizer alignment against plain loops over small made-up texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from atelier.llm import alignment

TEXTS = [(1, "The quick brown fox, the lazy dog."), (2, "The quick brown fox, the lazy dog."), (2, "the dog\n\n\tand  fox "),
         (3, None), (4, ""), (5, " "), (6, "a▁b"), (7, "naïve café 😀 <s> <|endoftext|> </s> <0x41>"), (None, "the fox"),
         (8, "x" * 3000), (9, "nul \x00 byte\r\n"), (10, "Straße und Mädchen " * 200)]


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rows, holders = [], Counter()
    for doc_id, text in texts:
        a = b = []
        if text and "▁" not in text:
            a, b = one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)
        sizes = [alignment.token_pair(folder).first_sizes[a], alignment.token_pair(folder).second_sizes[b]] if a else [[], []]
        ends = [np.cumsum(s).tolist() for s in sizes]
        starts = [[0, *e[:-1]] for e in ends]
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b))
                 if max(starts[0][i], starts[1][j]) < min(ends[0][i], ends[1][j])]
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((doc_id, len(a), len(b), len(groups), links, digest))
        holders.update(set(links))
    best = {}
    for (x, _), count in holders.items():
        best[x] = max(best.get(x, 0), count)
    return [(d, na, nb, g, len(ln), sum(holders[p] == best[p[0]] for p in ln), sum(holders[p] for p in ln), sha)
            for d, na, nb, g, ln, sha in rows]


def test_alignment_matches_plain_loops(spark):
    schema = "doc_id long, text string, block long, pair string"
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in TEXTS], schema).repartition(3)
    found = [tuple(r) for r in alignment.align_documents(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected(TEXTS), key=repr)
    assert alignment.align_documents(docs.limit(0)).count() == 0


def test_long_texts_are_cut_where_no_piece_reaches_across(monkeypatch):
    pair = alignment.token_pair(os.environ["TOKENIZER_DIR"])
    text = "one  two three\n four 😀 five  six  " * 50
    whole = pair.encode(text)
    monkeypatch.setattr(alignment, "PART_CHARS", 40)
    assert all((x == y).all() for x, y in zip(whole, pair.encode(text)))


@given(st.sets(st.integers(1, 5000), max_size=300), st.sets(st.integers(1, 5000), max_size=3000))
def test_galloping_ranks(short, long):
    short, long = np.array(sorted(short), np.int64), np.array(sorted(long), np.int64)
    assert (alignment.gallop(short, long) == np.searchsorted(long, short)).all()
