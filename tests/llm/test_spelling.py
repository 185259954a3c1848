"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from creditlake.llm.spelling import letter_runs, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or (len(a) == len(b) and a[same + 1 :] == b[same + 1 :]))


def plain(counts: dict[str, int]) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    others = {w: [v for v in words if near(w, v)] for w in words}
    form = {w: min((v for v in others[w]), key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(others[w]), words.get(form[w])) for w, n in words.items()}


def test_equals_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    # Made up for the test: few letters, so that most words have neighbours and repeated bigrams.
    counts = Counter({"".join(draw.choices("abé", k=draw.randint(4, 8))): draw.choice([1, 2, 3, 5, 9, 20, 45]) for _ in range(900)})
    counts |= Counter({"a" * n: 3 * n for n in range(4, 12)}) | Counter({"letter": 9, "leter": 4, "lettter": 3, "lettre": 3, "z" * 3000: 3, "z" * 2999: 9})
    runs = spark.createDataFrame([(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")], "word string, other string")
    got = spelling_variants(runs).collect()
    assert {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == plain(counts) and len(got) == len({r.word for r in got})


def test_letter_runs_and_no_words(spark):
    docs = spark.createDataFrame([(1, "Été-ABC1déf_ÿ ŝ"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, "Été"), (1, "abc"), (1, "déf"), (1, "ÿ")]
    assert spelling_variants(letter_runs(docs)).count() == 0
