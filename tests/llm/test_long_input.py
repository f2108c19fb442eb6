"""Very long values, which made-up texts and URLs hold here, end in time and keep their meaning."""

from __future__ import annotations

from pulsewire.llm import surrogates, url_rules


def test_long_secrets_and_names_get_distinct_surrogates(spark):
    # Invented credentials and addresses.
    base = "aB3" * 30_000
    texts = ["token=" + base, "token=" + base[:-1] + "4", "token=" + base, "mail " + "x" * 9000 + "@example.org", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in surrogates.pseudonymize_text(docs, key="test").collect()}
    assert found[0] == found[2] != found[1] and found[4] is None
    assert all(found[i] != texts[i] and len(found[i]) == len(texts[i]) for i in range(4))
    assert found[0].startswith("token=")


def test_hosts_of_many_labels_are_judged_by_their_last_ones(spark):
    rules = {"example.org/es/": "block", "com/": "block"}
    urls = ["http://" + "a." * 10_000 + "example.org/es/1", "http://" + "a." * 10_000 + "example.net/es/1", "http://" + "." * 5_000 + "com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {0: ("example.org/es/", "block"), 1: (None, "allow"), 2: ("com/", "block")}
