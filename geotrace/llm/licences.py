"""Finds licence notices with a positional index of their rare words.

Of the words that a file shares with a notice, the rarest are looked up, judged by how
many licence-bearing files have them.  Words that lie as far apart in the file as in the
notice vote for it being there; the notice counts if its key phrase stands at the place
voted for.  Everything runs as joins and aggregates of (file, word, position) rows, whose
number grows with the words of the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrace.llm.tables import materialize
from geotrace.session import tidy

# Words: runs of digits, letters and characters beyond ASCII.
LICENCE_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"

# Phrases that name a licence by themselves.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, key phrase and opening words of public licence notices.
NOTICES = [
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("apache", "apache license",
     "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("gpl", "gnu general public license", "licensed under the gnu general public license version"),
    ("gpl", "gnu general public license",
     "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial",
     "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by", "creative commons attribution 4",
     "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by", "cc by 4", "licensed under cc by 4 0"),
    ("cc-by", "cc by 3", "licensed under cc by 3 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "creative commons attribution sharealike",
     "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("isc", "isc license", "released under the isc license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that "
     "the above copyright notice and this permission notice appear in all copies"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("epl", "eclipse public license", "made available under the terms of the eclipse public license v 2 0"),
    ("zlib", "zlib license", "released under the zlib license"),
    ("zlib", "permission is granted to anyone to use this software for any purpose",
     "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "gnu affero general public license", "under the terms of the gnu affero general public license as published by the free software foundation"),
]

# Every name and key phrase has one of these; other files need no look-up.
HINT = r"(?i)licen[cs]e|permission|redistribution|unencumbered|cc[^0-9a-z]+by|creative[^0-9a-z]+commons"

RARE_WORDS = 5


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def notices(spark: SparkSession) -> DataFrame:
    """The notices as rows ``notice``, ``label``, ``n_notice``, ``word``, ``place``, ``is_key``."""
    rows = []
    for number, (label, key, text) in enumerate(NOTICES):
        words, phrase = text.split(), key.split()
        at = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        for place, word in enumerate(words):
            rows.append((number, label, len(words), word, place, at <= place < at + len(phrase)))
    names = ["notice", "label", "n_notice", "word", "place", "is_key"]
    table = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows])
    return spark.range(1).select(F.inline(table))


def _named(words: str, phrase: str, label: str) -> Column:
    """Places (``at``, ``label``) where the words of a licence's name stand in a row."""
    parts = phrase.split()
    name = F.array(*map(F.lit, parts))
    first = F.filter(F.transform(F.col(words), lambda w, i: F.when(w == parts[0], i)), lambda i: i.isNotNull())
    whole = F.filter(first, lambda i: F.slice(F.col(words), i + 1, len(parts)) == name)
    return F.transform(whole, lambda i: F.struct(i.cast("long").alias("at"), F.lit(label).alias("label")))


@tidy
def scan(docs: DataFrame) -> DataFrame:
    """Licences of every document, by name and by notice.

    Returns ``doc_id``, ``n_words``, ``names`` (places ``at`` and ``label`` of licence
    names), ``notices`` (``at``, ``label`` and ``score`` of notices: the share of
    their words in place) and ``score`` (the best, 0 if none).  Null texts count as
    empty; repeated rows are scanned each; an empty table gives no rows; other
    columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.when(text.rlike(HINT), F.regexp_extract_all(_lower(text), F.lit(f"({LICENCE_WORD})"), F.lit(1)))
    files = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("file"),
            F.col("doc_id").cast("long"),
            F.regexp_count(text, F.lit(LICENCE_WORD)).cast("long").alias("n_words"),
            words.alias("words"),
        ),
        "licence-words",
    )
    index = notices(docs.sparkSession)
    placed = files.where("words IS NOT NULL").select("file", F.posexplode("words").alias("at", "word"))
    postings = materialize(placed.join(F.broadcast(index.select("word").distinct()), "word"), "postings")

    # Words of the index by file, with the number of files that have them.
    owned = materialize(postings.select("file", "word").distinct(), "file-words")
    spread = owned.groupBy("word").agg(F.count("*").alias("n_files"))
    words_of = index.groupBy("notice", "word").agg(F.max("is_key").alias("in_key"))
    n_key_words = F.element_at(F.array(*[F.lit(len(set(key.split()))) for _, key, _ in NOTICES]), F.col("notice") + 1)
    rare = (
        owned.join(F.broadcast(words_of.join(spread, "word")), "word")
        .groupBy("file", "notice")
        .agg(F.count_if("in_key").alias("n_in_key"), F.slice(F.array_sort(F.collect_list(F.struct("n_files", "word"))), 1, RARE_WORDS).alias("rare"))
        .where(F.col("n_in_key") == n_key_words)
        .select("file", "notice", F.inline("rare"))
        .drop("n_files")
    )
    votes = (
        rare.join(F.broadcast(index.select("notice", "word", "place")), ["notice", "word"])
        .join(postings, ["file", "word"])
        .groupBy("file", "notice", (F.col("at") - F.col("place")).alias("start"))
        .agg(F.count_distinct("word").alias("votes"))
        .where(F.col("votes") >= (RARE_WORDS + 1) // 2)
        .select("file", "notice", "start")
    )
    # Where each word of the notice should stand, and whether it does.
    in_place = (
        votes.join(F.broadcast(index), "notice")
        .withColumn("at", F.col("start") + F.col("place"))
        .join(postings, ["file", "at", "word"])
        .groupBy("file", "notice", "start", "label", "n_notice")
        .agg(F.count("*").alias("n_found"), F.count_if("is_key").alias("n_key"))
    )
    n_key = F.element_at(F.array(*[F.lit(len(key.split())) for _, key, _ in NOTICES]), F.col("notice") + 1)
    by_file = (
        in_place.where(F.col("n_key") == n_key)
        .withColumn("score", F.col("n_found") / F.col("n_notice"))
        .groupBy("file")
        .agg(
            F.array_sort(F.collect_set(F.struct(F.col("start").cast("long").alias("at"), "label", "score"))).alias("notices"),
            F.max("score").alias("score"),
        )
    )
    return files.withColumn("names", F.array_sort(F.concat(*[_named("words", phrase, label) for phrase, label in NAMES.items()]))).join(by_file, "file", "left").select(
        "doc_id", "n_words", "names", "notices", F.coalesce("score", F.lit(0.0)).alias("score")
    )
