"""Licence phrases against a plain search, and notices with changed words."""

from __future__ import annotations

import re

from creditlake.llm.licenses import NOTICES, PHRASES, license_mentions

NOTICE = next(iter(NOTICES))
# Made up for the test.
TEXTS = {
    1: None, 2: "", 3: "license", 4: "MIT License, mit-license MIT  LICENSE", 5: "the Apache\nLicense general public", 6: "éMIT license",
    7: "GNU General Public License. general PUBLIC license mit license", 8: "x " * 5000 + "apache license", 9: "of the " * 300,
    10: NOTICE.replace("free of charge", "gratis, free of any charge").upper(), 11: NOTICE[: len(NOTICE) // 3], 12: "mit mit license license",
}


def plain(text: str | None) -> tuple:
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    hits = [(i, label) for phrase, label in PHRASES.items() for p in [phrase.encode().split()] for i in range(len(words)) if words[i : i + len(p)] == p]
    return len(words), len(hits), min((i for i, _ in hits), default=None), max((i for i, _ in hits), default=None), ",".join(sorted({x for _, x in hits}))


def test_phrases_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in TEXTS.items()], "doc_id long, text string, label string")
    got = {r.doc_id: r for r in license_mentions(docs).collect()}
    assert {k: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for k, r in got.items()} == {k: plain(t) for k, t in TEXTS.items()}
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")} for r in got.values())
    assert got[10].labels == "mit" and got[10].base_labels == "" and got[11].labels == "" and 0 < got[11].score < 0.5
    assert license_mentions(docs.limit(0)).count() == 0


def test_repeated_rows_stay_apart(spark):
    rows = [(1, "mit license x"), (1, "mit license x"), (1, "apache license"), (None, None), (None, None)]
    got = license_mentions(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_base, r.labels) for r in got) == [(0, 0, 0, ""), (0, 0, 0, ""), (1, 2, 1, "apache"), (1, 3, 1, "mit"), (1, 3, 1, "mit")]
