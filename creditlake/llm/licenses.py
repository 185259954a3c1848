"""Licence notices in documents, found by voting on diagonals.

The k-gram hashes at every word of every text are joined to the places where the templates have
them. A match at document word ``i`` and template word ``j`` votes for the diagonal ``i - j``, the
word where the template would start. A diagonal with a vote for every k-gram of the template is a
complete copy. Neighbouring diagonals are merged, so a notice with a few words put in or left out
still counts; it carries its label when enough of the template's k-grams are verified in the span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.words import NOT_ALNUM, Texts, shingles, slices, word_hashes

#: Words in a k-gram: the length of the shortest phrase.
GRAM = 2
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening sentences of common licence notices, as published with the licences.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
}
#: Words by which two merged diagonals may differ, and the share of k-grams that a notice needs.
DRIFT, COVERED = 3, 0.8


def license_mentions(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text with all licence phrases and notices in its text.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: places of complete phrases (null if
    none); ``base_labels`` and ``labels``: sorted, comma-joined labels of phrases, and of phrases
    and notices; ``score``: the best covered share of any template. A null or empty text has no
    words. Rows with the same key are separate texts.
    """
    templates = [(i, words, label, i < len(phrases)) for i, (words, label) in enumerate([*phrases.items(), *notices.items()])]
    places = [(int(h), i, at, len(g), label, exact) for i, words, label, exact in templates for g in [shingles(word_hashes(words), GRAM).view(np.int64)] for at, h in enumerate(g)]
    grams = docs.sparkSession.createDataFrame(places, "gram long, template int, place int, grams int, label string, exact boolean")

    def rolling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, words, first = Texts(batch.column(1)).words(NOT_ALNUM)
            counts = np.diff(first)
            doc = np.repeat(np.arange(len(batch)), np.maximum(counts - GRAM + 1, 0))
            at = np.arange(len(doc)) - np.repeat(np.cumsum(np.maximum(counts - GRAM + 1, 0)) - np.maximum(counts - GRAM + 1, 0), np.maximum(counts - GRAM + 1, 0))
            gram = shingles(words, GRAM).view(np.int64)[first[doc] + at] if len(doc) else np.empty(0, np.int64)
            yield pa.record_batch([batch.column(0), pa.nulls(len(batch), pa.int64()), pa.array(counts)], names=["key", "gram", "at"])
            yield pa.record_batch([batch.column(0).take(pa.array(doc)), pa.array(gram), pa.array(at)], names=["key", "gram", "at"])

    # Equal rows are counted once and returned as often as they came.
    texts = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias("key"), F.col(text).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    rows = texts.mapInArrow(rolling, f"key {kind}, gram long, at long")
    # A row without a k-gram carries its document's number of words. The templates are a few hundred rows.
    votes = (
        rows.join(F.broadcast(grams), "gram", "left").where("gram is null or template is not null")
        .groupBy("key", "template", "label", "exact", "grams", F.expr("if(template is null, null, at - place)").alias("diagonal"))
        .agg(F.max(F.expr("if(template is null, at, 0)")).alias("n_words"), F.count_if(F.col("template").isNull()).alias("copies"), F.collect_set("place").alias("places"))
    )
    by_template = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(by_template) > DRIFT), F.lit(True))
    spans = (
        votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(by_template))
        .groupBy("key", "template", "label", "exact", "grams", "span")
        .agg(F.sum("n_words").alias("n_words"), F.sum("copies").alias("copies"), F.min("diagonal").alias("start"), (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first("grams")).alias("covered"))
    )
    base = F.expr("exact and covered = 1")
    labelled = base | F.expr(f"not exact and covered >= {COVERED}")
    join = lambda where: F.array_join(F.array_sort(F.collect_set(F.when(where, F.col("label")))), ",")
    found = spans.groupBy("key").agg(
        F.sum("copies").alias("copies"), F.sum("n_words").alias("n_words"), F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        join(base).alias("base_labels"), join(labelled).alias("labels"), F.coalesce(F.max("covered"), F.lit(0.0)).alias("score"),
    )
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(F.col("key.key").alias(key), *found.columns[2:])
