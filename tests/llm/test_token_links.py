"""Linked tokens against a plain version that encodes whole texts and links them token by token."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from traintrack.llm import token_links as L
from traintrack.llm.byte_pairs import arc_labels, read_tokenizer
from traintrack.llm.perfect_hash import PerfectHash
from traintrack.llm.texts import tokenizer_path

TEXTS = [
    "The cat sat on the mat.", "the  cat \n sat\ton the mat ", None, "", " ", "  ", " lead", "a  b", "naïve café \U0001f600\U0001f600 日本語の文",
    "<|endoftext|> <s> </s> <unk> <0x41>", "odd ▁ sign", "tabs\t\t\tand\r\n\r\nlines  \n ", "-" * 300 + " " + "=" * 77, "x" * 5000,
    "The cat sat on the mat.", "it's they'll 12345 3.14 don't", "\x00\x1c \x1d a", "end ", "　wide 　 space", "café é",
]


def plain(texts):
    """Each text's figures, from whole encodings."""
    import sentencepiece
    from tokenizers import Tokenizer

    config = read_tokenizer(L.TOKENIZER_A)
    a = Tokenizer.from_str(config)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(L.TOKENIZER_B))
    labels = arc_labels(config)
    seen = []
    for text in texts:
        own_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        own_b = b.encode(text) if text else []
        bytes_a = [labels[i] for i in own_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in own_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            seen.append(([], []))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [([], []) for _ in cuts]
        for side, ids, ends in ((0, own_a, ends_a), (1, own_b, ends_b)):
            for i, end in zip(ids, ends, strict=True):
                groups[next(k for k, cut in enumerate(cuts) if end <= cut)][side].append(i)
        seen.append((groups, [(x, y) for xs, ys in groups for x in xs for y in ys]))
    counts = Counter(pair for _, links in seen for pair in set(links))
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    for groups, links in seen:
        shown = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        digest = hashlib.sha256(shown.encode()).hexdigest() if groups else ""
        sizes = (sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), len(links))
        yield *sizes, digest, sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links)


@pytest.mark.parametrize("at_once", [3, 1000])
def test_links_equal_those_of_whole_encodings(spark, monkeypatch, at_once):
    monkeypatch.setattr(L, "ROWS_AT_ONCE", at_once)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], L.TOKENIZER_B), "rb") as file:
        got = L.link_tokens(docs, read_tokenizer(L.TOKENIZER_A), file.read()).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == dict(enumerate(plain(TEXTS)))
    assert len(got) == len(TEXTS)


def test_no_documents_give_no_rows(spark):
    with open(tokenizer_path(L.TOKENIZER_B), "rb") as file:
        empty = spark.createDataFrame([], "doc_id long, text string")
        assert L.link_tokens(empty, read_tokenizer(L.TOKENIZER_A), file.read()).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_numbers_every_key_once(n):
    keys = np.random.default_rng(n).choice(1 << 40, n, replace=False)
    hashed = PerfectHash.unpacked(PerfectHash.of(keys).packed())
    assert sorted(hashed.numbers(keys).tolist()) == list(range(n))


def test_new_stretches_are_numbered_when_looked_up_and_encoded_once():
    with open(tokenizer_path(L.TOKENIZER_B), "rb") as file:
        aligner = L.Aligner(read_tokenizer(L.TOKENIZER_A), file.read())
    assert [aligner[s] for s in (" a", " b", " a")] == [0, 1, 0]
    assert aligner.new == [" a", " b"]
    aligner.learn()
    assert aligner.new == [] and aligner[" b"] == 1
    assert aligner.sizes[:, 2].tolist() == [1, 1]
