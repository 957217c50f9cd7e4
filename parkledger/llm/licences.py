"""Licence notices in files, by a positional index of rare words.

Known notices are templates of words, each with a mandatory key phrase. From the
whole corpus the document frequency of every template word is taken, and each
template is indexed by the two rarest words of its key phrase: word ->
(template, place in it). A file's words are looked up in this index; each one
found proposes where a template would begin. Where both words of a template
propose the same beginning, the two are aligned. An alignment counts if the
whole key phrase stands in its place and enough of the other words do.

Since the key phrase is mandatory, every notice that counts has both words in
place. The frequencies decide how much is looked up, never what is found.

The index is a literal of fixed size, so every file is scanned by itself with
built-in functions alone, and only word counts are shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Template(NamedTuple):
    """A notice: its label, its words and the phrase that must stand in it whole."""

    label: str
    words: str
    key: str


#: Phrases that name a licence wherever they stand.
PHRASES = [
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
]
#: Notices found even if some of their words differ. No word holds a k, since lower() also maps the Kelvin sign to it.
NOTICES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Template("mit", "released under the mit license", "mit license"),
    Template("apache-2", "licensed under the apache license version 2 0", "apache license"),
    Template("gpl-3", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "general public license version 2"),
    Template("lgpl", "licensed under the gnu lesser general public license version", "lesser general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    # Headings of whole licence texts.
    Template("gpl-3", "gnu general public license version 3 29 june 2007", "gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2 june 1991", "gnu general public license version 2"),
    Template("agpl-3", "gnu affero general public license version 3 19 november 2007", "gnu affero general public license"),
    Template("lgpl", "gnu lesser general public license version", "gnu lesser general public license"),
    Template("apache-2", "apache license version 2 0 january 2004", "apache license version 2 0"),
    Template("mpl-2", "mozilla public license version 2 0", "mozilla public license version 2 0"),
    # Their opening sentences, where they have no heading.
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    # Short identifiers in source files.
    *[
        Template(label, f"spdx license identifier {name}", f"spdx license identifier {name}")
        for label, name in {
            "mit": "mit", "apache-2": "apache 2 0", "gpl-3": "gpl 3 0", "gpl-2": "gpl 2 0", "agpl-3": "agpl 3 0", "lgpl": "lgpl",
            "mpl-2": "mpl 2 0", "bsd": "bsd", "isc": "isc", "unlicense": "unlicense", "cc-by-nc": "cc by nc", "cc-by-sa": "cc by sa",
        }.items()
    ],
]
#: The share of a notice's words that must stand in place.
LEAST_SCORE = 0.6


def words_of(text: Column) -> Column:
    """Words of digits, letters a-z and signs beyond ASCII, with A-Z lower-cased; a null text has none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def key_place(template: Template) -> int:
    """Where the key phrase begins in the template's words. A key phrase has two words at least."""
    own, key = template.words.split(), template.key.split()
    return next(i for i in range(len(own)) if own[i : i + len(key)] == key)


def document_frequencies(words: DataFrame, templates: list[Template]) -> dict[str, int]:
    """In how many files each template word stands; the result is as long as the templates' vocabulary at most."""
    vocabulary = sorted({w for t in templates for w in t.words.split()})
    found = words.select(F.explode(F.array_intersect(F.array(*map(F.lit, vocabulary)), "words")).alias("word"))
    return dict.fromkeys(vocabulary, 0) | {r.word: r["count"] for r in found.groupBy("word").count().collect()}


def licence_notices(files: DataFrame, phrases: list[Template] = PHRASES, notices: list[Template] = NOTICES) -> DataFrame:
    """Licences named in each file's `text`.

    Returns doc_id, n_words; n_base, first_word, last_word, base_labels for the
    places of `phrases`; labels, also with those of `notices`; and score, the
    share of words in place of the best alignment (0 without one). Labels are
    distinct, sorted and joined by commas; without any they are empty.

    Every row is judged by itself, repeated ones as well. A null text has no
    words, and an empty table gives an empty result.
    """
    templates = [*phrases, *notices]
    words = files.select("doc_id", words_of(F.col("text")).alias("words"))
    counts = document_frequencies(words, templates)
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, template in enumerate(templates):
        start, key = key_place(template), template.key.split()
        for place in sorted(range(len(key)), key=lambda i: (counts[key[i]], key[i], i))[:2]:
            postings.setdefault(key[place], []).append((number, start + place))

    entries = [F.struct(F.lit(w).alias("word"), F.lit(t).alias("template"), F.lit(p).alias("place")) for w, ps in postings.items() for t, p in ps]
    index, rare = F.array(*entries), F.array(*map(F.lit, postings))
    rows = []
    for template in templates:
        own, start, key = template.words.split(), key_place(template), template.key.split()
        rows.append(F.struct(F.lit(template.label).alias("label"), F.array(*map(F.lit, own)).alias("words"), F.array(*map(F.lit, range(start, start + len(key)))).alias("key")))
    known = F.array(*rows)

    places = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains(rare, w), F.struct(w.alias("word"), i.alias("at")))), lambda hit: hit.isNotNull())
    proposals = F.flatten(
        F.transform("places", lambda hit: F.transform(F.filter(index, lambda e: e["word"] == hit["word"]), lambda e: F.struct(e["template"].alias("template"), (hit["at"] - e["place"]).alias("start"))))
    )

    def standing(proposal: Column) -> Column:
        own = F.get(known, proposal["template"])["words"]
        return F.filter(F.transform(own, lambda w, i: F.when((proposal["start"] + i >= 0) & (F.get("words", proposal["start"] + i) == w), i)), lambda i: i.isNotNull())

    def judged(proposal: Column) -> Column:
        template = F.get(known, proposal["template"])
        return F.struct(
            (proposal["template"] < len(phrases)).alias("base"),
            proposal["start"].alias("start"),
            template["label"].alias("label"),
            (F.size(F.array_intersect(standing(proposal), template["key"])) == F.size(template["key"])).alias("keyed"),
            (F.size(standing(proposal)) / F.size(template["words"])).alias("score"),
        )

    none = F.array().cast("array<struct<word: string, at: int>>")
    hits = words.select("doc_id", "words", F.when(F.arrays_overlap("words", rare), places).otherwise(none).alias("places"))
    # Sorted, proposals that agree stand side by side.
    agreed = F.filter("proposals", lambda p, i: F.get("proposals", i + 1) == p)
    aligned = hits.withColumn("proposals", F.array_sort(proposals)).withColumn("alignments", F.transform(agreed, judged))
    aligned = aligned.withColumn("alignments", F.filter("alignments", lambda a: a["keyed"] & (a["score"] >= LEAST_SCORE)))
    base = F.filter("alignments", lambda a: a["base"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda a: a["label"]))), ",")

    starts = F.transform("base", lambda a: a["start"].cast("long"))
    return aligned.withColumn("base", base).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("alignments")).alias("labels"),
        F.coalesce(F.array_max(F.transform("alignments", lambda a: a["score"])), F.lit(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licence_notices(spark.read.parquet(f"{source_dir}/documents.parquet"))
