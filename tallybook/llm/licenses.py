"""Licence notices in texts, by a positional index of rare words.

Every notice has a key phrase that must stand in the text word for word.
The two rarest words of each phrase in the corpus are its entries in the
index.  A text is only looked at where such words stand: each gives the
places at which the phrase would begin, and only places that both words
agree on are compared with the whole phrase.  The score of a place is the
share of the notice's words, weighted by rarity, that stand where they should.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.text import NOT_ALPHANUMERIC, let, lower_ascii, split_words


@dataclass(frozen=True)
class Notice:
    label: str
    text: str
    key_phrase: str


#: Short phrases that count wherever they stand.
PHRASES = [
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
]
#: Usual wording of licence notices, lower-cased and without punctuation.
NOTICES = [
    Notice(
        "agpl-3.0",
        "it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license",
        "gnu affero general public license",
    ),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license"),
    Notice("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    Notice(
        "cc0-1.0",
        "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
        "waived all copyright and related or neighboring rights",
    ),
    Notice(
        "epl-2.0",
        "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0",
        "eclipse public license",
    ),
    Notice(
        "gpl-2.0",
        "it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license",
        "gnu general public license as published by the free software foundation either version 2",
    ),
    Notice("gpl-3.0", "this work is licensed under the gnu general public license version 3", "general public license version 3"),
    Notice(
        "gpl-3.0",
        "it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license",
        "gnu general public license as published by the free software foundation either version 3",
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice",
        "with or without fee is hereby granted provided that the above copyright notice",
    ),
    Notice(
        "lgpl",
        "it under the terms of the gnu lesser general public license as published by the free software foundation either version",
        "gnu lesser general public license",
    ),
    Notice("mit", "released under the mit license", "the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice(
        "zlib",
        "in no event will the authors be held liable for any damages arising from the use of this software",
        "in no event will the authors be held liable for any damages",
    ),
]


def word_rarity(documents: DataFrame, notices: list[Notice]) -> dict[str, float]:
    """Inverse document frequency, over all documents, of each word in the notices."""
    vocabulary = sorted({word for notice in notices for word in notice.text.split()})
    present = F.array_intersect(split_words(lower_ascii(F.col("text")), NOT_ALPHANUMERIC), F.lit(vocabulary))
    rows = documents.select(F.explode(F.array_append(present, F.lit(""))).alias("word")).groupBy("word").count().collect()
    counts = {row["word"]: row["count"] for row in rows}  # one row per word of the notices
    return {word: math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0))) + 1 for word in vocabulary}


def _entries(notice: Notice, rarity: dict[str, float]) -> list[int]:
    """Where in the key phrase its two rarest words stand."""
    phrase = notice.key_phrase.split()
    return sorted(range(len(phrase)), key=lambda i: (-rarity[phrase[i]], i))[:2]


def _places(notice: Notice, rarity: dict[str, float], words: Column, rare: Column) -> Column:
    """Where the notice's key phrase stands, each with the notice's score there."""
    phrase, whole = notice.key_phrase.split(), notice.text.split()
    before = next(i for i in range(len(whole)) if whole[i : i + len(phrase)] == phrase)
    weights = [rarity[word] for word in whole]

    def starts_by(entry: int) -> Column:
        return F.transform(F.filter(rare, lambda hit: hit["word"] == phrase[entry]), lambda hit: hit["i"] - entry)

    def stands(start: Column) -> Column:
        return (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, len(phrase)) == F.lit(phrase))

    def score(start: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            return total + F.when(F.get(words, start - before + i) == F.get(F.lit(whole), i), F.get(F.lit(weights), i)).otherwise(0.0)

        return F.least(F.aggregate(F.lit(list(range(len(whole)))), F.lit(0.0), add) / sum(weights), F.lit(1.0))

    def place(start: Column) -> Column:
        return F.struct(F.lit(notice.label).alias("label"), start.cast("long").alias("start"), F.lit(notice in PHRASES).alias("is_phrase"), score(start).alias("score"))

    first, *others = [starts_by(entry) for entry in _entries(notice, rarity)]
    agreed = F.array_intersect(first, others[0]) if others else first
    return F.transform(F.filter(agreed, stands), place)


def find_licences(documents: DataFrame, notices: list[Notice] | None = None) -> DataFrame:
    """Adds ``_licences``: ``n_words`` and ``places`` (label, start, is_phrase, score).

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased and counted from 0; ``start`` is where the key phrase begins.
    A null or empty text has no words and no places.  Notices that overlap
    are all reported.
    """
    notices = PHRASES + (NOTICES if notices is None else notices)
    rarity = word_rarity(documents, notices)
    entries = sorted({notice.key_phrase.split()[i] for notice in notices for i in _entries(notice, rarity)})

    def look_up(words: Column) -> Column:
        at = F.filter(F.transform(words, lambda word, i: F.when(word.isin(entries), F.struct(word.alias("word"), i.alias("i")))), lambda hit: hit.isNotNull())
        places = let(at, lambda rare: F.flatten(F.array(*[_places(notice, rarity, words, rare) for notice in notices])))
        return F.struct(F.size(words).cast("long").alias("n_words"), places.alias("places"))

    return documents.withColumn("_licences", let(split_words(lower_ascii(F.col("text")), NOT_ALPHANUMERIC), look_up))
