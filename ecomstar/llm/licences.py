"""Licence notices in texts, found through a positional index of the notices' words.

Templates are notices as they are usually written, with a key phrase that a match must have in
full.  A file is looked up by the key word of each template that fewest documents contain.  The
words of the templates found are then matched with the file's by relative position: words that
agree on where the template would start support the same place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecomstar.llm.storage import stored


class Template(NamedTuple):
    """A licence notice: lower-case words with single spaces; ``key`` is the part that may not differ."""

    label: str
    text: str
    key: str


# Notices that files commonly carry, by licence.
NOTICES = (
    Template("agpl-3", "licensed under the gnu affero general public license version 3", "affero general public license version 3"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
    Template("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("cc-by", "licensed under cc by 4 0", "cc by 4"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute this software for any purpose"),
    Template("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "granted free of charge to any person"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)


def words_of(text: Column) -> Column:
    """Runs of ASCII digits and letters and of characters beyond ASCII, in lower case; none for null.

    The Kelvin sign is replaced first, as it is the one character beyond ASCII whose lower-case
    form is an ASCII letter.
    """
    lowered = F.lower(F.replace(text, F.lit("\u212a"), F.lit("\u0138")))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0)), F.array().cast("array<string>"))


def licence_places(documents: DataFrame, templates: Sequence[Template] = NOTICES, least_share: float = 0.6, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``places`` of every document.

    A place has the ``start`` (word number from 0) of a template, the template's number in
    ``templates`` and ``share``: how much of the template's weight stands there, where rare words
    weigh more.  All words of the key phrase must stand in their places, and the share must reach
    ``least_share``.  A template may begin before the text does, if its key phrase is there.
    Null and empty texts have no words and no places; repeated rows are each scanned.
    """
    index = [
        (number, at, word, start <= at < start + len(key))
        for number, template in enumerate(templates)
        for words, key in [(template.text.split(), template.key.split())]
        for start in [next(i for i in range(len(words)) if words[i : i + len(key)] == key)]
        for at, word in enumerate(words)
    ]
    vocabulary = sorted({word for _, _, word, _ in index})
    words = F.transform(words_of(F.col(text)), lambda word, at: F.struct(at.alias("at"), word.alias("word")))
    scanned = documents.select(F.col(doc_id), F.explode(F.array(words)).alias("words"))  # a generator, so that texts are split once
    found = F.filter("words", lambda w: w["word"].isin(vocabulary))
    scanned = stored(scanned.select(doc_id, F.monotonically_increasing_id().alias("_row"), F.size("words").cast("long").alias("n_words"), found.alias("found")), "licence-words")

    held = scanned.select(F.explode(F.array_distinct("found.word")).alias("word")).groupBy("word").count()
    documents_with = dict(map(tuple, held.collect()))  # no more rows than the templates have words
    n_documents = scanned.count()
    weight = {word: math.log((n_documents + 1) / (documents_with.get(word, 0) + 0.5)) for word in vocabulary}
    rarest = {number: max((weight[word], word) for n, _, word, is_key in index if n == number and is_key)[1] for number in range(len(templates))}
    whole = {number: sum(weight[word] for n, _, word, _ in index if n == number) for number in rarest}
    postings = scanned.sparkSession.createDataFrame(
        [(word, number, at, is_key, weight[word] / whole[number]) for number, at, word, is_key in index], "word string, template int, offset int, is_key boolean, part double"
    )
    lookups = F.array(*[F.struct(F.lit(word).alias("word"), F.lit(number).alias("template")) for number, word in rarest.items()])
    looked_up = F.transform(F.filter(lookups, lambda entry: F.array_contains("held", entry["word"])), lambda entry: entry["template"])
    keys = F.array(*[F.lit(len(template.key.split())) for template in templates])
    places = (
        scanned.withColumn("held", F.array_distinct("found.word"))
        .select("_row", "found", looked_up.alias("templates"))
        .where(F.size("templates") > 0)
        .select("_row", "templates", F.inline("found"))
        .join(F.broadcast(postings), "word")
        .where(F.array_contains("templates", F.col("template")))
        .groupBy("_row", (F.col("at") - F.col("offset")).alias("start"), "template")
        .agg(F.count_if("is_key").alias("keys"), F.least(F.sum("part"), F.lit(1.0)).alias("share"))
        .where((F.col("keys") == F.get(keys, F.col("template"))) & (F.col("share") >= least_share))
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "template", "share"))).alias("places"))
    )
    nothing = F.array().cast(places.schema["places"].dataType)
    return scanned.join(places, "_row", "left").select(doc_id, "n_words", F.coalesce("places", nothing).alias("places"))
