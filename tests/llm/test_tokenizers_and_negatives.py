"""SentencePiece ids, aligned tokenizers and hard negatives, on rows made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cadence.llm import alignment, hard_negatives, jobs, sentence_pieces

MODEL, BYTE_BPE = jobs.tokenizer_file("piece_bpe_32k.model"), jobs.tokenizer_file("byte_bpe_50k.json")
PARTS = ["a", "th", "the", "ing", " ", "  ", "   ", "\n", "\t", "é", "ß", "🙂", "中", "文", "1", "23", "<s>", "'s",
         "--", "==", "<|endoftext|>", "\x00", "\x1c", "\x85", "\xa0", " ", "don't", "\r\n", "　", "ا", "▁"]


def random_texts(number: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 20))) for _ in range(number)]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_piece_ids_and_decoded_text_equal_the_library(library):
    with open(MODEL, "rb") as model:
        encoder = sentence_pieces.PieceEncoder(model.read(), most_kept=200)
    for text in ["", " ", "x" * 30_000, " " * 9_000, "=-" * 4_000, *random_texts(3_000)]:
        packed = encoder.encode(text)
        assert np.frombuffer(packed, "<i4").tolist() == library.encode(text)
        assert encoder.decode(packed) == library.decode(library.encode(text))


def test_any_ids_decode_as_in_the_library(library):
    with open(MODEL, "rb") as model:
        encoder = sentence_pieces.PieceEncoder(model.read())
    rng = random.Random(6)
    for _ in range(3_000):
        # Mostly bytes, which need not form characters.
        ids = [rng.choice([rng.randrange(32_000), rng.randrange(262), 28705]) for _ in range(rng.randint(0, 8))]
        assert encoder.decode(np.array(ids, "<i4").tobytes()) == library.decode(ids)


def test_documents_in_pieces(spark, library):
    rows = [(1, "Héllo  wörld", "x"), (1, "Héllo  wörld", "x"), (2, None, "y"), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = sentence_pieces.encode_and_decode_pieces(docs, MODEL).collect()
    hello = library.encode("Héllo  wörld")
    assert [(row.doc_id, row.ids, row.decoded) for row in got] == [
        (1, hello, "Héllo  wörld"), (1, hello, "Héllo  wörld"), (2, [], ""), (None, [], "")]
    assert sentence_pieces.encode_and_decode_pieces(docs.limit(0), MODEL).count() == 0


def aligned_by_hand(aligner, text: str | None) -> tuple[int, int, int, str, Counter]:
    """Tokens of both sides, groups and links of whole texts, group by group."""
    text = text or ""
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids
    b = aligner.b.encode(text)
    spelt_a, spelt_b = [aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]
    whole = (" " + text).encode()
    if not text or b"".join(spelt_a) != whole or b"".join(spelt_b) != whole:
        return 0, 0, 0, "", Counter()
    ends_a, ends_b = np.cumsum([len(x) for x in spelt_a]), np.cumsum([len(x) for x in spelt_b])
    groups, links, start = [], Counter(), 0
    for end in sorted({*ends_a.tolist()} & {*ends_b.tolist()}):
        ours = [i for i, at in zip(a, ends_a) if start < at <= end]
        theirs = [i for i, at in zip(b, ends_b) if start < at <= end]
        groups.append(f"{','.join(map(str, ours))}|{','.join(map(str, theirs))}")
        links.update((i, j) for i in ours for j in theirs)
        start = end
    return len(a), len(b), len(groups), ";".join(groups), links


def test_alignment_of_texts_equals_plain_grouping():
    aligner = alignment.Aligner(BYTE_BPE, MODEL, most_kept=100)
    # Runs of tabs and spaces make one group of thousands of tokens.
    texts = [None, "", " ", "a ", " " * 3_000, "\t " * 500, "中é" * 300, *random_texts(1_500)]
    for text, got in zip(texts, aligner.texts(texts), strict=True):
        n_a, n_b, n_groups, groups, links = aligned_by_hand(aligner, text)
        assert got[:5] == (n_a, n_b, n_groups, sum(links.values()), groups)
        assert dict(zip(zip(map(int, got[5]), map(int, got[6])), map(int, got[7]))) == links


@pytest.mark.parametrize("broadcast", [True, False])
def test_documents_aligned_over_the_corpus(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(alignment, "MOST_BROADCAST_LINKS", 0)
    texts = ["the thing", "the thing", "don't  sing", None, "", "▁", *random_texts(60), *["a copy"] * 40]
    docs = spark.createDataFrame(
        [(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, copies string")
    aligner = alignment.Aligner(BYTE_BPE, MODEL)
    by_hand = [aligned_by_hand(aligner, text) for text in texts]
    held = Counter(link for *_, links in by_hand for link in links)
    highest = defaultdict(int)
    for (a, _), count in held.items():
        highest[a] = max(highest[a], count)
    want = [(i, n_a, n_b, n_groups, sum(links.values()),
             sum(n for link, n in links.items() if held[link] == highest[link[0]]),
             sum(n * held[link] for link, n in links.items()),
             hashlib.sha256(groups.encode()).hexdigest() if n_a else "")
            for i, (n_a, n_b, n_groups, groups, links) in enumerate(by_hand)]
    got = alignment.align_documents(docs, BYTE_BPE, MODEL)
    assert sorted(map(tuple, got.collect())) == want
    assert alignment.align_documents(docs.limit(0), BYTE_BPE, MODEL).count() == 0


def negatives_by_hand(rows, is_anchor, positives=5, negatives=5):
    usable = {(i, label, tuple(np.floor(256 * np.array([*vector, *[0] * (4 - len(vector))]))))
              for i, label, vector in rows if None not in (i, label, vector)
              and None not in vector and np.isfinite(vector).all()}
    anchors = {}
    for i, label, vector in sorted(usable, reverse=True):
        if is_anchor(i):
            anchors[i] = label, vector
    found = []
    for anchor, (label, vector) in anchors.items():
        scored = sorted((-int(np.dot(vector, other)), i, at) for i, at, other in usable)
        same = [(score, i) for score, i, at in scored if at == label and i != anchor]
        for score, positive in same[:positives]:
            hard = [(other, i) for other, i, at in scored
                    if at != label and -80 * score <= -100 * other <= -100 * score]
            found += [(anchor, positive, rank, i, -score, -other)
                      for rank, (other, i) in enumerate(hard[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("at_once", [4, 2048])
def test_hard_negatives_equal_brute_force(spark, at_once):
    rng = np.random.default_rng(8)
    # Few different values, so many scores are equal.
    rows = [(i, int(rng.integers(3)), (rng.integers(-3, 9, 4) / 8).tolist()) for i in range(400)]
    rows += [rows[0], rows[10], (None, 1, [1.0] * 4), (401, None, [1.0] * 4), (402, 1, None), (403, 2, [0.5]),
             (404, 1, [1.0, None, 1.0, 1.0]), (405, 1, [float("nan")] * 4), (410, 0, [float("inf")] * 4),
             (420, 2, []), (430, 9, [1.0] * 4)]
    table = spark.createDataFrame(
        [(*row, "x") for row in rows], "vec_id long, label int, embedding array<double>, score string")
    got = hard_negatives.mine_hard_negatives(
        table.repartition(5), F.col("vec_id") % 10 == 0, anchors_at_once=at_once)
    want = negatives_by_hand(rows, lambda i: i % 10 == 0)
    assert len(want) > 300
    assert sorted(map(tuple, got.collect())) == want


def test_no_vectors_give_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
