"""Find license phrases and notices in texts by voting on diagonals.

Texts and templates are sequences of words.  Every rolling pair of words in a
text is joined to the places of that pair in the templates.  A hit votes for its
diagonal: the place in the text less the place in the template.  A phrase stands
where all its pairs vote for one diagonal, and is checked word by word.  For a
longer notice the votes of neighbouring diagonals are merged, so that a few added
or missing words do no harm.  Of these, only pairs that stand in the notice's
order count, each once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpanel.session import cut_lineage

#: Phrases that must stand word for word, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Other notices, found from NOTICE_SHARE of their word pairs in order on.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
}
NOTICE_SHARE = 0.8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """Lower-cased runs of digits, ASCII letters and characters beyond ASCII; none for a null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _pairs(words: Column) -> Column:
    """A hash of each word with the next one."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.lit(1), F.size(words))), lambda a, b: F.xxhash64(a, b))


def _in_order(hits: Column) -> Column:
    """How many hits (place, before: the place in the text, negated) form the longest chain that rises in both places."""

    def add(ends: Column, hit: Column) -> Column:
        # ends[i] is the earliest place in the text at which a chain of i + 1 hits can end.
        at = -hit["before"]
        shorter = F.size(F.filter(ends, lambda end: end < at))
        return F.concat(F.slice(ends, F.lit(1), shorter), F.array(at), F.slice(ends, shorter + 2, F.size(ends)))

    return F.size(F.aggregate(F.array_sort(hits), F.array().cast("array<int>"), add))


def scan_licenses(documents: DataFrame, phrases: dict | None = None, notices: dict | None = None) -> DataFrame:
    """License phrases and notices in every document (doc_id, text).

    Returns doc_id, n_words, n_phrases (places where a phrase stands), first_word
    and last_word (the smallest and largest of these, from 0; null if none),
    phrase_labels and labels (those of the notices too; distinct, sorted, joined by
    commas) and score (1 for a phrase, else the best notice's share of pairs, else
    0).  There is one row for each input row, repeated ones included.  A null text
    is empty.  Phrases and notices have two words or more.
    """
    spark = documents.sparkSession
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    rows = [(i, t.split(), label, exact) for i, (t, label, exact) in enumerate([(t, l, True) for t, l in phrases.items()] + [(t, l, False) for t, l in notices.items()])]
    templates = spark.createDataFrame(rows, "template int, words array<string>, label string, exact boolean")
    places = templates.select("template", "label", "exact", F.col("words").alias("template_words"), F.posexplode(_pairs(F.col("words"))).alias("place", "pair"))
    places = places.filter(F.col("place") < F.size("template_words") - 1)

    # A document is known by its id and a hash of its text, so repeated rows are scanned alike.
    key = F.xxhash64("doc_id", "text").alias("key")
    texts = documents.select(key, text_words(F.col("text")).alias("words"))
    # An outer explosion: before an inner one Spark would add a filter that works out all pairs once more.
    paired = texts.withColumn("text_pairs", _pairs(F.col("words")))
    hits = paired.select("key", "words", F.posexplode_outer("text_pairs").alias("at", "pair")).join(F.broadcast(places), "pair")
    start = F.col("at") - F.col("place")
    span = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("template_words"))
    votes = (
        hits.withColumn("start", start)
        .withColumn("same", (start >= 0) & (span == F.col("template_words")))
        .filter("same or not exact")
        .groupBy("key", "template", "label", "exact", "start", (F.size("template_words") - 1).alias("pairs"))
        .agg(F.collect_set("place").alias("places"))
    )
    votes = cut_lineage(votes)  # read twice, and few
    near = Window.partitionBy("key", "template").orderBy("start").rangeBetween(-2, 2)
    placed = F.transform("places", lambda place: F.struct(place.alias("place"), (-(F.col("start") + place)).alias("before")))
    merged = votes.filter("not exact").withColumn("hits", F.flatten(F.collect_list(placed).over(near)))
    notice = merged.withColumn("share", _in_order(F.col("hits")) / F.col("pairs")).drop("hits")
    found = votes.filter("exact and size(places) = pairs").withColumn("share", F.lit(1.0)).unionByName(notice.filter(F.col("share") >= NOTICE_SHARE))
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    own = F.when(F.col("exact"), F.col("start")).cast("long")
    licenses = found.groupBy("key").agg(
        F.count(own).alias("n_phrases"),
        F.min(own).alias("first_word"),
        F.max(own).alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("phrase_labels"),
        joined("label").alias("labels"),
        F.max("share").alias("score"),
    )
    sized = documents.select("doc_id", key, F.size(text_words(F.col("text"))).cast("long").alias("n_words"))
    return sized.join(licenses, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_phrases", F.lit(0)).cast("long").alias("n_phrases"),
        "first_word",
        "last_word",
        F.coalesce("phrase_labels", F.lit("")).alias("phrase_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
