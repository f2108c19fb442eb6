"""Search, token alignment and fingerprints on small made-up texts, against plain Python versions of their rules."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsewire.llm import fingerprints, lexical_search, packing, token_alignment

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sentence(seed: int, words: int, letters: str = "abcé") -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), rng.integers(1, 4))) for _ in range(words))


# Made-up texts: null, empty, blank, ties, copies, repeated rows, a missing id, and a very long one.
ROWS = [
    (1, None), (2, ""), (3, " \n\t--"), (4, "Ab ab"), (5, "ab AB"), (6, "ab-ab"), (None, "ab ab"), (7, sentence(7, 20_000)), (8, "É é x9"),
    *((i, sentence(i, 5 + i % 90)) for i in range(10, 200)), (200, "same row a b c"), (200, "same row a b c"), (201, "Odd <|endoftext|> token▁here  two spaces"),
]
ITEMS = [(1, "ab"), (2, sentence(500, 30)), (3, None), (4, "--"), (5, "nowhereatall"), (6, "ab AB b c c c é"), (6, "a row"), (None, "same row")]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in ROWS], "doc_id long, text string, id string, n long, row long").repartition(5)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in ITEMS], "item_id long, text string, question string")


def plain_search(k: int) -> Counter:
    terms = [Counter(TERM.findall((text or "").translate(LOWER))) for _, text in ROWS]
    size = [sum(own.values()) for own in terms]
    total, length, held = sum(map(bool, size)), sum(size), Counter(word for own in terms for word in own)
    answers = []
    for item, text in ITEMS:
        scores = []
        for (doc_id, _), own, n in zip(ROWS, terms, size, strict=True):
            m = 75 + 25 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 12 * m))
                        for w in TERM.findall((text or "").translate(LOWER)) if own[w])
            if score:
                scores.append((-score, doc_id is not None, doc_id))
        answers += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return Counter(answers)


@pytest.mark.parametrize("k", [1, 20, 1000])
def test_search_finds_the_best_documents(docs, items, k):
    assert Counter(map(tuple, lexical_search.search(docs, items, k).collect())) == plain_search(k)


def test_search_in_blocks_of_questions_and_small_ranges(docs, items, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUESTIONS", 3)
    assert Counter(map(tuple, lexical_search.search(docs, items).collect())) == plain_search(20)


def test_search_of_empty_tables(docs, items):
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_treap_skips_ranges_but_returns_every_tie():
    rng = np.random.default_rng(5)
    grid = rng.integers(0, 50, (37, 3000)) * (rng.random((37, 3000)) < 0.2)
    terms, documents = np.nonzero(grid)
    treap = lexical_search.Treap.build(terms, documents, grid[terms, documents])
    for asked in (np.array([3]), np.array([0, 5, 36]), np.arange(20)):
        weights = rng.integers(1, 9, len(asked))
        scores = weights @ grid[asked]
        least = max(1, np.sort(scores)[-10])
        found, values = treap.search(asked, weights, 10)
        assert sorted(found) == np.flatnonzero(scores >= least).tolist()
        assert (values == scores[found]).all()


@pytest.fixture(scope="module")
def tokenizer_paths():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_ranks(), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(text, ranks, pieces):
    """Tokens, groups and links by comparing all byte ranges."""
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    left = tokenizers.Tokenizer.from_file(os.path.splitext(ranks)[0] + ".json")
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=pieces)
    spell = packing.token_bytes(ranks)
    ids = left.encode(" " + text, add_special_tokens=False).ids, right.encode(text)
    spelled = [spell[i] for i in ids[0]], [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]
    if not text or any(b"".join(side) != (" " + text).encode() for side in spelled):
        return 0, 0, "", Counter()
    ends = [np.cumsum([len(token) for token in side]).tolist() for side in spelled]
    shared, groups = sorted(set(ends[0]) & set(ends[1])), []
    for low, high in zip([0, *shared], shared):
        groups.append("|".join(",".join(str(i) for i, end in zip(own, end_of) if low < end <= high) for own, end_of in zip(ids, ends)))
    spans = [list(zip(own, [0, *end_of], end_of)) for own, end_of in zip(ids, ends)]
    links = Counter((a, b) for a, s, e in spans[0] for b, t, f in spans[1] if s < f and t < e)
    return len(ids[0]), len(ids[1]), ";".join(groups), links


def test_alignment_matches_a_comparison_of_all_tokens(docs, tokenizer_paths):
    short = docs.where("doc_id is null or doc_id <> 7")
    found = token_alignment.judge_links(token_alignment.align(short, *tokenizer_paths).checkpoint()).collect()
    want = [(i, plain_alignment(t or "", *tokenizer_paths)) for i, t in ROWS if i != 7]
    total, most = sum((links for _, (*_, links) in want), Counter()), defaultdict(int)
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    expected = Counter((i, a, b, groups, sum(links.values()), sum(n for p, n in links.items() if total[p] == most[p[1]]), sum(n * total[p] for p, n in links.items()))
                       for i, (a, b, groups, links) in want)
    assert Counter((r["doc_id"], r["n_a"], r["n_b"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in found) == expected
    assert any(r["n_a"] == 0 and r["doc_id"] == 2 for r in found)
    assert token_alignment.align(docs.limit(0), *tokenizer_paths).count() == 0


def test_alignment_of_long_words_and_spaces(tokenizer_paths):
    aligner = token_alignment.Aligner(*tokenizer_paths)
    rows = list(aligner.align(["x" * 1000, "x" * 200_000, "a" + " " * 300_000 + "b", None, "end"]))
    assert rows[0][3] == plain_alignment("x" * 1000, *tokenizer_paths)[2]
    assert rows[1][0] > 20_000 and rows[3][:3] == (0, 0, 0) and rows[4][0] > 0


def test_long_white_space_gets_the_same_token_ids(tokenizer_paths):
    encode = packing.load_encoder(tokenizer_paths[0])
    for run in (" ", "\n", "\t \n"):
        long, short = encode("a" + run * 400_000 + "b"), encode("a" + run * 3000 + "b")
        assert len(long) > len(short) and long[0] == short[0] and long[-1] == short[-1]
    border = "a" + " " * 12_000 + "<|endoftext|> b"
    assert encode(border).tolist() == [*encode("a").tolist(), *encode(border[1:]).tolist()]


def shingles(text: str | None) -> set:
    words = (text or "").translate(LOWER).split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_fingerprints_estimate_shared_shingles(spark):
    base = sentence(1, 400, "abcdefgh").split()
    rows = [(i, " ".join(base[:cut] + sentence(i + 2, 400 - cut, "abcdefgh").split())) for i, cut in enumerate((400, 380, 300, 200, 40, 0))]
    pairs = spark.createDataFrame([(i, " ".join(base), text, 5) for i, text in rows], "id long, text string, other string, n long")
    found = fingerprints.fingerprints(pairs, {"text": "one", "other": "two"}).withColumn("like", fingerprints.likeness(F.col("one"), F.col("two")))
    assert found.columns == ["id", "n", "one", "two", "like"]
    for row in found.collect():
        one, two = shingles(" ".join(base)), shingles(rows[row["id"]][1])
        assert abs(row["like"] - len(one & two) / len(one | two)) < 0.15


def test_equal_texts_have_equal_fingerprints(docs):
    found = defaultdict(set)
    for row in fingerprints.fingerprints(docs.withColumn("own", F.col("text")), {"text": "fingerprint"}).collect():
        found[" ".join((row["own"] or "").translate(LOWER).split())].add(row["fingerprint"])
    assert all(len(values) == 1 for values in found.values())
    assert found[""] == {"0" * 512} and len(set().union(*found.values())) == len(found)


def test_alike_documents_are_found_and_verified(spark):
    base = sentence(3, 200, "abcdefgh").split()
    rows = [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join([*base[:190], "other", *base[191:]])), (4, " ".join(base[:120])), (5, None), (6, ""), (None, " ".join(base) + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["asked_id"], r["found_id"]): (r["copies"], round(r["similarity"], 9)) for r in fingerprints.find_alike(docs.where("doc_id in (1, 5, 6)"), docs).collect()}
    want = {}
    for doc_id, copies, text in ((1, 2, rows[0][1]), (3, 1, rows[2][1]), (None, 1, rows[6][1])):
        one, two = shingles(rows[0][1]), shingles(text)
        want[1, doc_id] = (copies, round(len(one & two) / len(one | two), 9))
    assert found == want
