"""Spelling variants: words that differ by one letter, found through pivotal bigrams.

All bigrams are ordered by how many words have them. A word's prefix is its three rarest bigrams,
and its two pivots are the disjoint pair in it that the fewest words have. One edit can't destroy
both pivots, and the survivor lies in the prefix of the other word, unless that word's prefix ends
earlier in the order, in which case the words swap roles.

The survivor also limits positions: the text on one side of it is unchanged, so that side is part of
the index key. The side with the edit is halved, and one of its halves is unchanged too. Pairs that
agree in such a key are verified by their edit distance.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.scratch import stored

#: Letters of a word: ASCII ones and those from U+00C0 to U+00FF, so there are few bigrams.
LETTERS = "A-Za-zÀ-ÿ"
#: Bigrams in a prefix: one edit destroys two, and one must be left.
PREFIX = 3


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, word``: every run of letters in every text, with A to Z in lower case; null has none."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(key, F.explode(F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]+"), F.lit(0))).alias("word"))


def pivots(word: str, ranks: dict[str, int]) -> tuple[int, int, int, dict[int, int], dict[int, int]]:
    """The pivots of a word, the rank at which its prefix ends, and the prefix itself.

    The prefix is given by the first and by the last position of each of its bigrams, by rank. The
    first pivot is a first position and the second one a last position: text that is unchanged up to
    a bigram, or from it on, has it in the same place. Going through the word, ``best`` is the rarest
    bigram that ended before the current one.
    """
    ranked = [ranks[word[i : i + 2]] for i in range(len(word) - 1)]
    end = sorted(ranked)[PREFIX - 1]
    lasts = {rank: at for at, rank in enumerate(ranked) if rank <= end}
    firsts = {rank: at for at, rank in reversed(list(enumerate(ranked))) if rank <= end}
    starting, best, least = sorted((at, rank) for rank, at in firsts.items()), None, None
    for at, rank in sorted((at, rank) for rank, at in lasts.items()):
        while starting and starting[0][0] + 2 <= at:
            ended = starting.pop(0)
            best = ended if best is None or ended[1] < best[1] else best
        if best is not None and (least is None or best[1] + rank < least[0]):
            least = best[1] + rank, best[0], at
    return least[1], least[2], end, firsts, lasts


def halves(text: str, size: int) -> Iterator[tuple[str, str]]:
    """The first and the last half that a text of ``size`` letters has, if ``text`` differs by an edit in the other."""
    if size // 2 <= len(text):
        yield "first", text[: size // 2]
    if size - size // 2 <= len(text):
        yield "last", text[len(text) - size + size // 2 :]


def keys(word: str, ranks: dict[str, int]) -> tuple[int, set[str], set[str]]:
    """The rank at which the word's prefix ends, the keys it asks for and the keys it is found by."""
    first, second, end, firsts, lasts = pivots(word, ranks)
    # The edit lies after the first pivot or before the second one.
    sides = [("after", word[: first + 2], word[first + 2 :]), ("before", word[second:], word[:second])]
    asked = {" ".join([side, same, *half]) for side, same, changed in sides for half in halves(changed, len(changed))}
    sides = [("after", word[: at + 2], word[at + 2 :]) for at in firsts.values()] + [("before", word[at:], word[:at]) for at in lasts.values()]
    found = {" ".join([side, same, *half]) for side, same, changed in sides for size in range(max(len(changed) - 1, 0), len(changed) + 2) for half in halves(changed, size)}
    return end, asked, found


def near_words(words: DataFrame) -> DataFrame:
    """``word, other, n, other_n`` for all pairs, both ways, that differ by one letter.

    ``words`` (``word, n``) are distinct and have at least ``PREFIX + 1`` letters.
    """
    grams = words.select(F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))).alias("gram"))
    # At most the square of the number of letters.
    ranks = {r.gram: i for i, r in enumerate(grams.groupBy("gram").count().orderBy("count", "gram").collect())}

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, ends, asks = [], [], [], []
            for row, word in enumerate(batch.column("word").to_pylist()):
                end, asked, found = keys(word, ranks)
                texts += [*asked, *found]
                rows += [row] * (len(asked) + len(found))
                ends += [end] * (len(asked) + len(found))
                asks += [True] * len(asked) + [False] * len(found)
            at = pa.array(rows, pa.int64())
            yield pa.record_batch([batch.column("word").take(at), batch.column("n").take(at), pa.array(texts, pa.string()), pa.array(ends, pa.int32()), pa.array(asks, pa.bool_())], names=["word", "n", "key", "last", "asks"])

    entries = stored(words.select("word", "n").mapInArrow(indexed, "word string, n long, key string, last int, asks boolean").withColumn("key", F.xxhash64("key")), "pivots")
    asking = entries.where("asks").select("key", "word", "n", "last")
    held = entries.where("not asks").select("key", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("last").alias("other_last"))
    pairs = asking.join(held, "key").where((F.col("last") <= F.col("other_last")) & (F.abs(F.length("word") - F.length("other")) <= 1) & (F.levenshtein("word", "other", 1) == 1))
    pairs = pairs.select("word", "other", "n", "other_n")
    return pairs.unionByName(pairs.selectExpr("other word", "word other", "other_n n", "n other_n")).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from ``word`` ends; every round doubles the steps."""
    reached = stored(forms.selectExpr("word", "form root"), "roots")
    while True:
        onward = reached.selectExpr("word root", "root further")
        step = stored(reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        reached = step.drop("moved")
        if not step.where("moved").limit(1).count():
            return reached


def spelling_variants(runs: DataFrame, letters: int = 5, least: int = 3, times: int = 2, word: str = "word") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that is long and frequent enough.

    ``runs`` has one row per occurrence of a word of ``LETTERS``; null words are left out. ``n``
    counts a word's occurrences and ``n_near`` the words that differ from it by one letter put in,
    left out or replaced. ``form`` is the most frequent of these (the smallest of equally frequent
    ones), if it is at least ``times`` as frequent as the word. ``root`` is reached by following
    forms, and is the word itself where it has none. ``letters`` must exceed ``PREFIX``, ``times`` 1.
    """
    counted = runs.where(F.length(word) >= letters).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least)
    words = stored(counted, "words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    forms = words.join(near, "word", "left").withColumn("kept", -F.col("best.n") >= times * F.col("n"))
    forms = forms.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("kept"), F.col("best.form")).alias("form"), F.when(F.col("kept"), -F.col("best.n")).alias("form_n"))
    forms = stored(forms, "forms")
    ends = roots(forms.where("form is not null"))
    return forms.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
