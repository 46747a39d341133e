"""License notices in documents, found by diagonal voting over word pairs.

Every pair of consecutive words is joined to its places in known notices. A
copied notice puts all its pairs on one diagonal, the difference between the
place in the text and the place in the notice. Votes are counted by diagonal;
a word too many or too few moves the rest to a neighbouring diagonal, so
neighbours are merged before the share of the notice that was found is judged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A text's words, after A-Z became a-z: digits, a-z and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that must stand word for word.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wordings of common notices, at most 65 words each, by license: short references, file headers and the openings of
#: full texts. Words in brackets tell a license from others with a similar notice and must stand next to each other.
NOTICES = {
    "agpl-3.0": [
        "this program is free software you can redistribute it and or modify it under the terms of the [gnu affero general public license] as published by the free software foundation either [version 3] of the license or at your option any later version",
        "[gnu affero general public license version 3] 19 november 2007",
        "released under the [gnu affero general public license] version 3",
        "released under the [gnu agpl] version 3",
    ],
    "apache-2.0": [
        "[apache license version 2 0] january 2004",
        "licensed under the apache license version 2 0",
        "released under the [apache license] 2 0",
        "released under the [apache 2 0] license",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "released under the [bsd license]",
        "released under the [bsd 2 clause] license",
        "released under the [bsd 3 clause] license",
    ],
    "cc-by-nc": [
        "licensed under cc [by nc] 4 0",
        "licensed under a creative commons [attribution noncommercial] 4 0 international license",
        "licensed under a creative commons [attribution non commercial] 4 0 international license",
    ],
    "cc-by-sa": [
        "licensed under a creative commons [attribution sharealike] 4 0 international license",
        "licensed under a creative commons [attribution share alike] 4 0 international license",
        "licensed under cc [by sa] 4 0",
    ],
    "cc0-1.0": [
        "the person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law",
        "licensed under [cc0 1 0]",
    ],
    "gpl-2.0": [
        "this program is free software you can redistribute it and or modify it under the terms of the [gnu general public license] as published by the free software foundation either [version 2] of the license or at your option any later version",
        "[gnu general public license version 2] june 1991",
        "released under the [gnu general public license version 2]",
    ],
    "gpl-3.0": [
        "this program is free software you can redistribute it and or modify it under the terms of the [gnu general public license] as published by the free software foundation either [version 3] of the license or at your option any later version",
        "[gnu general public license version 3] 29 june 2007",
        "this work is licensed under the [gnu general public license version 3]",
        "released under the [gnu general public license version 3]",
        "released under the [gnu gpl] version 3",
        "released under the [gnu gpl v3]",
    ],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
        "released under the [isc license]",
    ],
    "lgpl-2.1": [
        "this library is free software you can redistribute it and or modify it under the terms of the [gnu lesser general public license] as published by the free software foundation either [version 2 1] of the license or at your option any later version",
        "[gnu lesser general public license version 2 1] february 1999",
        "released under the [gnu lesser general public license version 2 1]",
    ],
    "lgpl-3.0": [
        "this program is free software you can redistribute it and or modify it under the terms of the [gnu lesser general public license] as published by the free software foundation either [version 3] of the license or at your option any later version",
        "[gnu lesser general public license version 3] 29 june 2007",
        "released under the [gnu lesser general public license version 3]",
    ],
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "released under the [mit license]",
    ],
    "mpl-2.0": [
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "released under the [mozilla public license] 2 0",
        "released under the [mozilla public license] version 2 0",
        "[mozilla public license version 2 0] 1 definitions",
    ],
    "unlicense": [
        "this is free and unencumbered software released into the public domain",
        "released under the unlicense",
    ],
}
#: Share of a notice's word pairs that must be found, and how far apart diagonals may be to count together.
MIN_SHARE, MAX_SHIFT = 0.75, 2


def _pairs(spark) -> DataFrame:
    """Every word pair of the phrases and notices, with its place; ``needed`` has a bit for each place that must be found."""
    rows = []
    notices = [(text, label) for label, texts in NOTICES.items() for text in texts]
    for exact, known in ((True, PHRASES.items()), (False, notices)):
        for text, label in known:
            words = re.findall(WORD, text)
            needed = (1 << len(words) - 1) - 1 if exact else 0
            for name in re.finditer(r"\[.*?\]", text):
                start, size = len(re.findall(WORD, text[: name.start()])), len(re.findall(WORD, name[0]))
                needed |= sum(1 << i for i in range(start, start + size - 1))
            rows += [(a, b, text, label, exact, i, len(words) - 1, needed) for i, (a, b) in enumerate(zip(words, words[1:], strict=False))]
    return spark.createDataFrame(
        rows, "first string, second string, notice string, label string, exact boolean, place int, n_pairs int, needed long"
    )


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License phrases and notices of every document.

    Returns for each row ``id_col``, ``n_words``, ``n_base`` (places of the
    exact phrases), ``first_word`` and ``last_word`` (the first and last of
    these places, in words from 0, else NULL), ``base_labels`` and ``labels``
    (of phrases, and of phrases and notices: distinct, sorted, joined by commas)
    and ``score`` (the largest share of a phrase or notice that was found, 0 if
    it isn't enough for a label). NULL text counts as empty.
    """
    # Beyond A-Z, only the Kelvin sign becomes an ASCII letter; put another letter in its place.
    text = F.lower(F.replace(F.coalesce(text_col, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    # Rows stay apart by their number even where ids repeat.
    docs = docs.select(F.col(id_col).alias("id"), words.alias("words")).withColumn("row", F.monotonically_increasing_id())
    pairs = F.arrays_zip("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))))
    pairs = docs.select("row", "id", F.posexplode_outer(pairs).alias("at", "pair"))
    pairs = pairs.select("row", "id", "at", F.col("pair.words").alias("first"), F.col("pair.1").alias("second"))
    # The last word has no second one. Its place tells the number of words, and every text keeps this row.
    n_words = F.when(F.col("second").isNull(), F.coalesce(F.col("at") + 1, F.lit(0))).cast("long")
    notice = ["notice", "label", "exact", "n_pairs", "needed"]
    votes = (
        pairs.join(F.broadcast(_pairs(docs.sparkSession)), ["first", "second"], "left")  # a fixed table of some hundred rows
        .where("notice IS NOT NULL OR second IS NULL")
        .groupBy("row", "id", *notice, (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("found"), F.max(n_words).alias("n_words"))
    )
    order = Window.partitionBy("row", "notice").orderBy("diagonal")
    shift = F.when(F.col("exact"), 0).otherwise(MAX_SHIFT)
    starts = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > shift, F.lit(True))
    share = F.bit_count("found") / F.col("n_pairs")
    spans = (
        votes.withColumn("starts", starts.cast("int"))
        .withColumn("span", F.sum("starts").over(order))
        .groupBy("row", "id", *notice, "span")
        .agg(F.min("diagonal").alias("diagonal"), F.bit_or("found").alias("found"), F.max("n_words").alias("n_words"))
        .withColumn("share", F.when(F.expr("found & needed = needed") & (share >= MIN_SHARE), share))
    )

    def joined(label: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(label)), ",")

    is_found = F.col("share").isNotNull()
    label, base = F.when(is_found, F.col("label")), F.when(is_found & F.col("exact"), F.col("diagonal")).cast("long")
    return spans.groupBy("row", "id").agg(
        F.max("n_words").alias("n_words"), F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        joined(F.when(F.col("exact"), label)).alias("base_labels"), joined(label).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).select(F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
