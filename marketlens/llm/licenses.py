"""License statements in texts, found by ordered rules on native expressions.

A text is reduced to its lower-case words with single spaces around them.  A
rule is a regular expression over such words with a label, a keyword that a
text must hold for the rule to be tried, and a relevance.  Texts without any
keyword skip all rules.  Where findings overlap, one that lies inside another
is dropped; of equal spans the rule of higher relevance stays.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Plain phrases and their labels; these labels always stay.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label, keyword and name of each license; versions follow the name.
NAMES = [
    ("gpl", "general", "(?:gnu )?general public license", "1|1 0|2|2 0|3|3 0"),
    ("gpl", "gpl", "(?:gnu )?gpl", "1|1 0|2|2 0|3|3 0"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license", "2|2 0|2 1|3|3 0"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", "2|2 0|2 1|3|3 0"),
    ("lgpl", "library", "(?:gnu )?library general public license", "2|2 0"),
    ("agpl", "affero", "(?:gnu )?affero general public license", "1|1 0|3|3 0"),
    ("agpl", "agpl", "(?:gnu )?agpl", "1|1 0|3|3 0"),
    ("gfdl", "documentation", "(?:gnu )?free documentation license", "1 1|1 2|1 3"),
    ("apache", "apache", "apache (?:software )?license", "1 0|1 1|2|2 0"),
    ("mit", "mit", "mit (?:x11 )?license", ""),
    ("isc", "isc", "isc license", ""),
    ("bsd", "bsd", "(?:new |modified |simplified |revised )?bsd license|bsd [234] clause(?: license)?", ""),
    ("mpl", "mozilla", "mozilla public license", "1 0|1 1|2|2 0"),
    ("epl", "eclipse", "eclipse public license", "1|1 0|2|2 0"),
    ("cddl", "distribution", "common development and distribution license", "1 0|1 1"),
    ("cpl", "common", "common public license", "1 0"),
    ("eupl", "european", "european union public licen[cs]e", "1 0|1 1|1 2"),
    ("artistic", "artistic", "artistic license", "1 0|2 0"),
    ("boost", "boost", "boost software license", "1 0"),
    ("zlib", "zlib", "zlib(?: libpng)? license", ""),
    ("unlicense", "unlicense", "the unlicense", ""),
    ("wtfpl", "what the", "do what the fuck you want to public license", "2"),
    ("psf", "python", "python software foundation license", "2"),
    ("odbl", "database", "open (?:data commons open )?database license", "1 0"),
    ("ofl", "font", "(?:sil )?open font license", "1 0|1 1"),
    ("cc0", "cc0", "cc0", "1 0"),
    ("cc-by", "cc by", "cc by", "2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "cc by", "cc by sa", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "cc by", "cc by nc", "2 0|2 5|3 0|4 0"),
    ("cc-by-nd", "cc by", "cc by nd", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd", "2 0|2 5|3 0|4 0"),
    ("cc-by", "attribution", "creative commons attribution", "2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "attribution", "creative commons attribution share ?alike", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "attribution", "creative commons attribution non ?commercial", "2 0|2 5|3 0|4 0"),
    ("cc-by-nd", "attribution", "creative commons attribution no ?deriv(?:ative)?s", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc-sa", "attribution", "creative commons attribution non ?commercial share ?alike", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc-nd", "attribution", "creative commons attribution non ?commercial no ?deriv(?:ative)?s", "2 0|2 5|3 0|4 0"),
]
#: Labels and short SPDX names that could mean something else on their own; they count in a reference only.
SHORT = [
    ("mit", "mit"),
    ("isc", "isc"),
    ("bsd", "0bsd|bsd [1234] clause"),
    ("gpl", "gpl [123] 0(?: only| or later)?"),
    ("lgpl", "lgpl (?:2 0|2 1|3 0)(?: only| or later)?"),
    ("agpl", "agpl [13] 0(?: only| or later)?"),
    ("gfdl", "gfdl 1 [123](?: only| or later)?"),
    ("apache", "apache (?:1 0|1 1|2 0)"),
    ("mpl", "mpl (?:1 0|1 1|2 0)"),
    ("epl", "epl [12] 0"),
    ("cddl", "cddl 1 [01]"),
    ("cpl", "cpl 1 0"),
    ("eupl", "eupl 1 [012]"),
    ("artistic", "artistic [12] 0"),
    ("boost", "bsl 1 0"),
    ("zlib", "zlib"),
    ("unlicense", "unlicense"),
    ("wtfpl", "wtfpl"),
    ("psf", "psf 2 0|python 2 0"),
    ("odbl", "odbl 1 0"),
    ("ofl", "ofl 1 [01]"),
    ("cc0", "cc0 1 0"),
]
#: How a text refers to a license, with the relevance of such a reference.
REFERENCES = [
    ("(?:released|licensed|distributed|available|published) under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?", 1.0),
    ("spdx license identifier ", 1.0),
    ("subject to (?:the )?(?:terms (?:and conditions )?of )?(?:the )?", 0.95),
    ("(?:permitted|granted|covered) (?:by|under) (?:the )?", 0.95),
    ("", 0.8),
]
#: Sentences of license texts themselves.
TEXTS = [
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "or without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "redistribute", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", "(?:released|placed|dedicated) (?:in|in ?to|to) the public domain"),
    ("proprietary", "rights", "all rights reserved"),
    ("proprietary", "confidential", "proprietary and confidential"),
]
#: Parts of the normalized words of which a text needs one for any rule to apply.
GATE = ("licen", "cc by", "gpl", "cc0", "creative commons", "bsd", "permission", "redistribut", "public domain", "rights reserved", "proprietary", "unencumbered")


def rules() -> list[dict]:
    """All rules: every reference to every license and its versions, short names, and the sentences."""
    out = []
    for label, keyword, name, versions in NAMES:
        for reference, relevance in REFERENCES:
            # the longest version first, so that a finding spans all of it
            version = "|".join(sorted(versions.split("|"), key=len, reverse=True))
            ending = f"(?:(?: (?:version |v ?)?|v)(?:{version})(?: or (?:any )?later(?: version)?)?)?" if versions else ""
            out.append({"label": label, "keyword": keyword, "relevance": relevance, "pattern": f"{reference}(?:{name}){ending}"})
    # an identifier may join several names, each of which is a finding of its own; what stands before is looked at last
    earlier = f"(?:(?:{'|'.join(name for _, name in SHORT)}) (?:or|and) )?" * 3
    for reference in ("spdx license identifier ", "licensed under ", "licensed under the "):
        out += [{"label": label, "keyword": reference, "relevance": 1.0, "pattern": f"(?:{name})(?<= {reference}{earlier}(?:{name}))"} for label, name in SHORT]
    out += [{"label": label, "keyword": keyword, "relevance": 1.0, "pattern": text} for label, keyword, text in TEXTS]
    return [r | {"pattern": f"(?<= )(?:{r['pattern']})(?= )"} for r in out]


def _findings(words: Column, rule: Column) -> Column:
    """Spans (in characters) of all matches of a rule; pieces between matches give their places."""
    matches = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    gaps = F.transform(F.split(words, rule["pattern"], -1), F.char_length)
    nothing = F.array().cast("array<struct<start:int,back:int,relevance:double,label:string>>")
    state = F.struct(F.lit(0).alias("at"), nothing.alias("found"))

    def add(s: Column, m: Column) -> Column:
        start, end = s["at"] + m["gap"], s["at"] + m["gap"] + F.char_length(m["text"])
        span = F.struct(start.alias("start"), (-end).alias("back"), (-rule["relevance"]).alias("relevance"), rule["label"].alias("label"))
        return F.struct(end.alias("at"), F.concat(s["found"], F.array(span)).alias("found"))

    pairs = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda t, g: F.struct(t.alias("text"), g.alias("gap")))
    return F.aggregate(pairs, state, add)["found"]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License findings of every row of ``docs`` (doc_id, text, any others).

    Returns doc_id, n_words, n_base (places of the plain phrases), first_word
    and last_word (where the first and the last of them start, in words from 0),
    base_labels, labels (those of the rules too; both sorted and joined by
    commas) and score (the highest relevance found, else 0).  Words are runs of
    letters, digits and other characters beyond ASCII; A-Z are lower-cased.  A
    null or blank text has no words and no labels.
    """
    text = F.coalesce("text", F.lit(""))
    plain = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_replace(F.concat(F.lit(" "), plain, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    n_words = F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long")
    gate = F.lit(False)
    for word in GATE:
        gate = gate | F.col("words").contains(word)
    gated = docs.select("doc_id", n_words.alias("n_words"), words.alias("words")).withColumn("words", F.when(gate, F.col("words")))

    phrase = F.lit("(?<= )(?:" + "|".join(PHRASES) + ")(?= )")
    spaces = lambda s: F.char_length(s) - F.char_length(F.replace(s, F.lit(" "), F.lit("")))
    pieces = F.split("words", phrase, -1)
    found = F.regexp_extract_all("words", phrase, F.lit(0))
    after = spaces(F.element_at("_pieces", -1)) + spaces(F.element_at("_phrases", -1))
    based = gated.withColumns({"_pieces": pieces, "_phrases": found}).withColumns(
        {
            "n_base": F.coalesce(F.size("_phrases"), F.lit(0)),
            "first_word": F.when(F.size("_phrases") > 0, spaces(F.element_at("_pieces", 1)) - 1),
            "last_word": F.when(F.size("_phrases") > 0, F.col("n_words") - after),
            "_base": F.transform("_phrases", lambda p: F.element_at(F.create_map(*(F.lit(x) for kv in PHRASES.items() for x in kv)), p)),
        }
    )

    table = F.from_json(F.lit(json.dumps(rules())), "array<struct<label:string,keyword:string,relevance:double,pattern:string>>")
    tried = F.filter(table, lambda r: F.col("words").contains(r["keyword"]))
    spans = F.array_sort(F.flatten(F.transform(tried, lambda r: _findings(F.col("words"), r))))
    # by start, then the longest first: a span inside an earlier one ends no later than the furthest end so far
    state = F.struct(F.lit(0).alias("end"), F.lit(0.0).alias("score"), F.array().cast("array<string>").alias("labels"))
    outer = F.aggregate(
        "_spans",
        state,
        lambda s, x: F.when(-x["back"] <= s["end"], s).otherwise(
            F.struct((-x["back"]).alias("end"), F.greatest(s["score"], -x["relevance"]).alias("score"), F.array_union(s["labels"], F.array(x["label"])).alias("labels"))
        ),
    )
    none = F.array().cast("array<string>")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (
        based.withColumn("_spans", F.when(F.col("words").isNotNull(), spans))
        .withColumn("_outer", outer)
        .select(
            "doc_id",
            "n_words",
            F.col("n_base").cast("long").alias("n_base"),
            F.col("first_word").cast("long").alias("first_word"),
            F.col("last_word").cast("long").alias("last_word"),
            joined(F.coalesce("_base", none)).alias("base_labels"),
            joined(F.concat(F.coalesce("_base", none), F.coalesce("_outer.labels", none))).alias("labels"),
            F.coalesce("_outer.score", F.lit(0.0)).alias("score"),
        )
    )


def document_licenses(spark, root: str) -> DataFrame:
    """License findings of all ``documents``."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
