"""Corpus operators on small made-up texts, against plain Python versions of the same rules."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from pulsewire.llm import decontamination, language, licenses, near_duplicates, packing, repetition, surrogates, toxicity, url_rules, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sentence(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgé"), 5)) for _ in range(words))


# Made-up texts: null, empty, blank, one word, long, repeated lines, near copies and repeated rows.
BASE = sentence(1, 300)
ROWS = [
    (1, BASE), (2, BASE), (3, BASE + " tail"), (4, None), (5, ""), (6, " \n\t"), (7, "Word"), (8, "word"), (None, "no id here"), (9, sentence(2, 20_000)),
    (10, "same line\n" * 40), (11, sentence(3, 60)), (11, sentence(3, 60)), (12, "É #1 *$ <a>\u3000b\u00a0c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS], "doc_id long, text string, id string, n long")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_repetition_counts_match_plain_python(docs, nothing):
    def plain(text):
        words, seen, again = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        grams = list(zip(words, words[1:], words[2:]))
        count = Counter(grams)
        inside = {j for i, g in enumerate(grams) if count[g] > 1 for j in (i, i + 1, i + 2)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), again, len(inside)

    found = repetition.repetition(docs).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter((i, *plain(t)) for i, t in ROWS)
    judged = {r["doc_id"]: r["repetitive"] for r in repetition.repetition_verdict(repetition.repetition(docs)).collect()}
    assert judged[10] and not judged[1] and not judged[5]
    assert repetition.repetition(nothing).count() == 0


def test_packing_places_every_token_once(docs, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack(docs.where("doc_id is null or doc_id <> 11"), packing.default_ranks(), size=128).collect()
    for doc_id, text in ROWS:
        if doc_id != 11:
            own = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == doc_id)
            assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for offset, length in sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence):
            assert offset == end
            end += length
        assert end <= 128
    assert packing.pack(nothing, packing.default_ranks()).count() == 0


def test_added_tokens_inside_texts_keep_their_ids():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = packing.load_encoder(packing.default_ranks())
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>x  ", "it's <|endoftext| >  \n<|endoftext|>"):
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_patterns_use_each_length_as_often_as_it_occurs():
    histogram = {1: 5, 3: 1000, 500: 7, 700: 40, 1024: 3}
    used = Counter()
    for count, lengths in packing.pack_lengths(histogram):
        assert sum(lengths) <= 1024
        for length in lengths:
            used[length] += count
    assert used == histogram


def test_surrogates_are_distinct_stable_and_leave_nothing(spark, nothing):
    # Made-up personal data and credentials.
    values = [f"+1 (523) 555-{i:04d}" for i in range(300)] + [f"jo{i}@mail.example.com" for i in range(50)] + ["13.149.130.89", "4111 1111 1111 1111", "password=b7db7aa4a5fcc78305"]
    text = "\n".join(f"call {v} now" for v in values)
    done = surrogates.pseudonymize(spark.createDataFrame([(1, text), (2, text), (3, None), (4, "")], "doc_id long, text string"), "key").orderBy("doc_id").collect()
    assert done[0]["text"] == done[1]["text"] and done[2]["text"] is None and done[3]["text"] == ""
    new = [done[0]["text"][e["start"] : e["end"]] for e in done[0]["entities"]]
    assert len(set(new)) == len(new) == len(values) and not set(new) & set(values)
    card = re.sub(r"\D", "", new[-2])
    assert surrogates.luhn_digit(card[:-1]) == card[-1]
    name = surrogates.surrogate("person", "Frau Anna Schmidt", b"k")
    assert name.split()[1] in surrogates.GIVEN_NAMES["female", "latin"] and name.split()[1] != "Anna"
    assert surrogates.pseudonymize(nothing, "key").count() == 0


def test_international_phone_numbers_are_replaced_in_any_grouping():
    # Made-up numbers.
    numbers = ["+33 6 12 34 56 78", "+49 30 901820", "+15551234567", "+1 (555) 123-4567", "+49 (0)30 / 901820", "+354 555 1234", "+44.20.7946.0958", "+7 495 123-45-67"]
    for number in numbers:
        new, found = surrogates.replace_entities(f"call {number}, or 24 others", b"k")
        assert [(kind, end - start) for kind, start, end in found] == [("phone", len(number))]
        assert new.startswith(f"call {number[:2]}") and number not in new and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"call {number}, or 24 others")
    one, other = (re.sub(r"\D", "", surrogates.surrogate("phone", n, b"k")) for n in numbers[2:4])
    assert one == other


def test_secrets_are_found_whatever_the_case_of_their_key_word():
    # Made-up credentials without digits.
    for key in ("Api-Key: ", "apiKey = ", "PassWord: ", "TOKEN=", "sEcReT: "):
        new, found = surrogates.replace_entities(f"first line\n{key}qwertzuiopas\nlast line", b"k")
        assert [kind for kind, _, _ in found] == ["secret"] and "qwertzuiopas" not in new and key in new


def test_further_mentions_of_a_person_get_the_same_surrogates():
    # Made-up persons.
    text = "Keller came. Herr Dr. Anna Keller-Braun said so.\nAnna Keller left, Braun's Kellerei and Peter stayed. Call Anna Maria."
    new, found = surrogates.replace_entities(text, b"k")
    anna, keller, braun = (surrogates.surrogate("person", n, b"k") for n in ("Anna", "Keller", "Braun"))
    assert len({anna, keller, braun, "Anna", "Keller", "Braun"}) == 6
    assert new == f"{keller} came. Herr Dr. {anna} {keller}-{braun} said so.\n{anna} {keller} left, {braun}'s Kellerei and Peter stayed. Call {anna} Maria."
    assert [new[a:b] for _, a, b in found] == [keller, f"Herr Dr. {anna} {keller}-{braun}", f"{anna} {keller}", braun, anna]


def test_permutation_reaches_every_value_and_moves_all():
    for size in (2, 3, 10, 255, 1000):
        moved = [surrogates.Permutation(b"k", size, "x")(i) for i in range(size)]
        assert sorted(moved) == list(range(size)) and all(i != m for i, m in enumerate(moved))


def test_open_packs_are_filled_before_new_ones_begin():
    assert sum(count for count, _ in packing.pack_lengths({700: 100, 100: 1000})) == 170


def test_benchmark_passages_are_found_and_removed(spark, docs, nothing):
    passage = " ".join(BASE.split()[40:70])
    benchmark = spark.createDataFrame([("a", passage.upper().replace("É", "é")), ("b", "same line same"), ("c", None), ("d", "")], "item_id string, text string")
    items = decontamination.benchmark_windows(benchmark).checkpoint()
    rows = decontamination.find_hits(docs, items, decontamination.scan(docs, items)).collect()
    assert sorted((r["n_hit"], r["items"]) for r in rows) == [(30, ["a"]), (30, ["a"]), (30, ["a"]), (79, ["b"])]
    kept = decontamination.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(ROWS) - 4
    cut = {r["doc_id"]: r["text"] for r in decontamination.decontaminate(docs, benchmark, remove="spans").collect()}
    assert cut[1] == " ".join(BASE.split()[:40] + BASE.split()[70:]) and cut[4] is None and cut[7] == "Word"
    assert decontamination.decontaminate(nothing, benchmark).count() == 0
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(ROWS)


def test_archives_round_trip_in_small_ranges(spark, scratch):
    pages = [(i, f"http://x/{i}", html) for i, html in enumerate(["a" * 1500, "b", None, "a" * 1500, "b", "\x1f\x8b\x08 é" * 300, "a" * 1500])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("page_id", "url", "cast(html as binary) html")
    linked = warc.with_revisits(table, "page_id", "html")
    path = f"{scratch}/archive"
    warc.write_archives(linked.selectExpr("cast(page_id as string) record_id", "url uri", "html payload", "cast(refers_to as string) refers_to"), path, "2026-01-01T00:00:00Z")
    for size in (50, 1 << 20):
        found = {int(r["record_id"]): r for r in warc.read_archives(spark, path, size).collect()}
        assert len(found) == len(pages) == warc.read_archives(spark, path, size).count()
        for page_id, url, html in pages:
            raw, row = (html or "").encode(), found[page_id]
            assert (row["payload_bytes"], row["payload_digest"], row["uri"]) == (len(raw), hashlib.sha1(raw).hexdigest(), url)
            later = page_id in (0, 3)
            assert (row["record_type"], row["refers_to"], row["payload"]) == (("revisit", "6", None) if later else ("response", None, raw))


def test_many_copies_do_not_cost_a_language(spark):
    # Made-up texts: one language has many rows but only two texts.
    rows = [(sentence(i % 2 + 5000, 30), "fr") for i in range(4000)] + [(sentence(i, 30).upper(), "en") for i in range(400)]
    model = language.learn(spark.createDataFrame(rows, "text string, lang string"), per_language=20)
    assert model.languages == ["en", "fr"]


def test_languages_are_learned_from_labels(spark, docs, nothing):
    words = {"en": "the of and that with".split(), "fr": "été une leçon où être".split()}
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(words[lang], 40)), lang) for i in range(200) for lang in words]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(labelled.where("doc_id % 2 = 0"))
    held_out = language.identify(labelled.where("doc_id % 2 = 1"), model).join(labelled.dropDuplicates(["doc_id", "lang"]), "doc_id")
    assert language.identify(labelled, model).where("lang_pred not in ('en', 'fr') or score < 0.5").count() == 0 and held_out.count() > 0
    texts = [t for _, t, _ in rows]
    odds = model.log_odds(language.cut_windows(*language.W.text_bytes(language.pa.array(texts), lower=True))[0])
    assert np.mean(odds.argmax(1) == [model.languages.index(lang) for _, _, lang in rows][: len(odds)]) > 0.9
    assert {r["lang_pred"] for r in language.identify(docs.where("doc_id in (4, 5, 6)"), model).collect()} == {"und"}
    assert language.keep_identified(docs, model, 0.0).columns == docs.columns
    assert language.identify(nothing, model).count() == 0 and language.learn(labelled.limit(0)) is None


def test_licence_texts_match_whatever_their_layout(spark, nothing):
    table = licenses.license_table(spark, [("X", "Permission is granted to sublicense this software."), ("Y", "Odd notice without usual words.")])
    rows = [(1, "Copyright (c) 2020 A\n\nPERMISSION is granted to\nsub-license this Software"), (2, "intro\nodd notice, without usual words\nend"), (3, "permission is granted"), (4, None), (5, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), table).orderBy("doc_id").collect()
    assert [(r["licenses"], r["whole"]) for r in found] == [(["X"], "X"), (["Y"], None), ([], None), ([], None), ([], None)]
    assert licenses.find_licenses(nothing, table).count() == 0


def test_whole_licence_files_are_recognised(spark):
    texts = {p.stem: p.read_text(encoding="utf-8") for p in Path(licenses.__file__).with_name("license_texts").glob("*.txt")}
    titles = {"MIT": "The MIT License (MIT)", "BSD-2-Clause": 'BSD 2-Clause "Simplified" License', "BSD-3-Clause": "BSD 3-Clause License", "ISC": "ISC License", "Zlib": "zlib License", "0BSD": "BSD Zero Clause License"}
    rows = [(name, f"{titles[name]}\n\nCopyright (c) 2020, A\nAll rights reserved.\n\n{text}" if name in titles else text) for name, text in texts.items()]
    apache = texts["Apache-2.0"]
    rows += [("Apache-2.0", apache[: apache.index("APPENDIX")]), ("Apache-2.0", apache.replace("Copyright [yyyy] [name of copyright owner]", "Copyright 2020 A"))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r["doc_id"]: r["whole"] for r in licenses.find_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert [found[i] for i in range(len(rows))] == [name for name, _ in rows]
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= texts.keys()


def test_near_duplicates_match_brute_force(spark, docs, nothing):
    rng = np.random.default_rng(9)
    base, rows = BASE.split()[:120], [(i, t) for i, t in ROWS if i not in (None, 11)]
    for i in range(100, 260):  # a family large enough for long lists
        words = list(base)
        for at in rng.integers(0, len(words), rng.integers(0, 14)):
            words[at] = f"edit{rng.integers(1000)}"
        rows.append((i, " ".join(words)))
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
    label = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]) and sets[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert sorted(tuple(r) for r in found) == sorted((i, len(sets[i]), label[i], label[i] == i) for i in sets)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and Counter(r["doc_id"] for r in kept.collect()) == Counter([1, 4, 5, 6, 7, None, 9, 10, 11, 12])
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_small_sets_at_the_limit_are_linked(spark):
    # 32 and 31 words of which 28 are shared: exactly four fifths of the 35 in all.
    words = [[f"w{i}x{j}" for j in range(35)] for i in range(40)]
    rows = [(2 * i + side, " ".join(w[:32] if side == 0 else w[4:])) for i, w in enumerate(words) for side in (0, 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=1).collect()
    assert sorted(r[2] for r in found) == sorted(2 * i for i in range(40) for _ in (0, 1))


def test_toxic_examples_are_recognised(spark, docs, nothing):
    rows = [(i, sentence(i + 50, 40) + (" you awful zorgling" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.learn(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(table, index).collect()}
    assert all((found[i]["score"] >= 0.5) == bool(y) for i, _, y in rows if i >= 300)
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(docs, index).collect())
    assert toxicity.score_toxicity(nothing, index).count() == 0 and toxicity.learn(table, table.limit(0)) is None


def test_nearest_examples_equal_a_full_comparison():
    rng = np.random.default_rng(5)

    def vector(some):
        terms = np.sort(rng.choice(40, rng.integers(1, some), replace=False))
        weights = rng.integers(1, 4, len(terms)).astype(float)
        return terms, weights / np.sqrt((weights**2).sum())

    for size in (0, 1, 64, 700):
        examples = sorted((vector(6) for _ in range(size)), key=lambda v: v[0][v[1].argmax()])
        index, dense = toxicity.BlockIndex(examples, 40), np.zeros((size, 40))
        for i, (terms, weights) in enumerate(examples):
            dense[i, terms] = weights
        for _ in range(100):
            terms, weights = vector(9)
            cosines = (dense[:, terms] @ weights).round(12)
            want = [i for i in np.lexsort((np.arange(size), -cosines)) if cosines[i] > 0][:15]
            found, near = index.nearest(terms, weights, 15)
            assert found.tolist() == want and np.allclose(near, cosines[want])


def test_copies_of_rare_toxic_examples_are_recognised(spark):
    # Made-up texts: no wording is shared by the toxic ones.
    rows = [(i, sentence(i + 900, 40), int(i % 4 == 0)) for i in range(40)]
    table = spark.createDataFrame(rows + [(i + 100, text, y) for i, text, y in rows], "doc_id long, text string, toxic int")
    index = toxicity.learn(table, table.where("doc_id < 100").select("doc_id", "toxic"))
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(table, index).collect()}
    assert all((found[i + 100]["score"] >= 0.5) == bool(y) and found[i + 100]["evidence"][0] == i for i, _, y in rows)


def test_cascade_answers_exactly_for_every_url(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/1?x", "https://example.org/en/12#a", "https://myexample.org/es/", "x://org", "x://shop.com/de/", "x://com/fr/?"]
    urls += [f"http://h{i}.example.{t}/{p}/{i}" for i in range(300) for t in ("com", "org", "net") for p in ("de", "es", "en")]
    rules = url_rules.DEFAULT_RULES

    def plain(url):
        host = path = ""
        if url and "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = host.translate(LOWER)
        fits = [r for r in rules if ("." + host).endswith("." + r[: r.index("/")]) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        return host, path, rule, rules.get(rule, "allow")

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert sorted(tuple(r) for r in url_rules.judge_urls(pages, rules).collect()) == [(i, *plain(u)) for i, u in enumerate(urls)]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
