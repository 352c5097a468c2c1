"""Licence notices in free text, found by ordered signature rules.

A signature is a regular expression with a label, a priority and a keyword.  The signatures are
built from a list of licence families: each family has its names, versions and short forms, and
each name is looked for in a few standing sentences.  A text is searched only by the signatures
whose keyword it contains, so that almost all texts are passed over after one cheap test.

Detections overlap: "Apache License, Version 2.0" also contains "Apache License".  They are
read in order of their start, and one that lies inside another of the same or a higher priority
is dropped.

Beside the signatures stand three plain phrases that are counted as runs of whole words.  Words
are runs of ASCII letters, digits and any non-ASCII characters; A-Z equals a-z.

Only DataFrame functions are used, and nothing is shuffled.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics.llm.storage import table

BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"

#: White space other than one space: signatures and keywords take each run of it for a space.
SPACES = r" [ \t\r\n]++|[\t\r\n][ \t\r\n]*+"

#: Phrases counted word by word, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, keyword in lower case, names as patterns, versions.
FAMILIES = [
    ("apache", "apache", ["apache(?: software)? licen[sc]e", "apache"], ["1.0", "1.1", "2.0"]),
    ("agpl", "affero", ["(?:gnu )?affero general public licen[sc]e"], ["1.0", "3.0"]),
    ("agpl", "agpl", ["agpl"], ["1.0", "3.0"]),
    ("lgpl", "lesser", ["(?:gnu )?lesser general public licen[sc]e"], ["2.1", "3.0"]),
    ("lgpl", "lgpl", ["lgpl"], ["2.0", "2.1", "3.0"]),
    ("gpl", "general public", ["(?:gnu )?general public licen[sc]e"], ["1.0", "2.0", "3.0"]),
    ("gpl", "gpl", ["(?:gnu )?gpl"], ["1.0", "2.0", "3.0"]),
    ("gfdl", "free documentation", ["(?:gnu )?free documentation licen[sc]e"], ["1.1", "1.2", "1.3"]),
    ("mpl", "mozilla", ["mozilla public licen[sc]e"], ["1.0", "1.1", "2.0"]),
    ("epl", "eclipse", ["eclipse public licen[sc]e"], ["1.0", "2.0"]),
    ("cddl", "common development", ["common development and distribution licen[sc]e"], ["1.0", "1.1"]),
    ("eupl", "european union", ["european union public licen[sc]e"], ["1.0", "1.1", "1.2"]),
    ("artistic", "artistic", ["artistic licen[sc]e"], ["1.0", "2.0"]),
    ("osl", "open software", ["open software licen[sc]e"], ["1.0", "2.0", "2.1", "3.0"]),
    ("afl", "academic free", ["academic free licen[sc]e"], ["1.2", "2.0", "2.1", "3.0"]),
    ("ofl", "open font", ["(?:sil )?open font licen[sc]e"], ["1.0", "1.1"]),
    ("odbl", "open database", ["open database licen[sc]e"], ["1.0"]),
    ("bsl", "boost", ["boost software licen[sc]e"], ["1.0"]),
    ("zpl", "zope", ["zope public licen[sc]e"], ["1.1", "2.0", "2.1"]),
    ("mit", "mit licen", ["mit licen[sc]e"], []),
    ("mit", "x11 licen", ["(?:mit/)?x11 licen[sc]e"], []),
    ("bsd", "bsd", ["(?:[234]-clause )?bsd(?: [234]-clause)? licen[sc]e"], []),
    ("isc", "isc licen", ["isc licen[sc]e"], []),
    ("zlib", "zlib", ["zlib(?:/libpng)? licen[sc]e"], []),
    ("wtfpl", "wtfpl", ["wtfpl"], []),
    ("unlicense", "unlicense", ["(?:the )?unlicense"], []),
    ("cc0", "cc0", ["cc0"], ["1.0"]),
    ("public-domain", "public domain", ["public domain"], []),
]
#: Creative Commons terms, by short form and by name.
CC_TERMS = {
    "by": "attribution",
    "by-sa": "attribution-sharealike",
    "by-nd": "attribution-noderivatives",
    "by-nc": "attribution-noncommercial",
    "by-nc-sa": "attribution-noncommercial-sharealike",
    "by-nc-nd": "attribution-noncommercial-noderivatives",
}
FIELDS = ("keyword", "pattern", "label", "priority", "confidence")
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

#: Standing sentences around a name, with the confidence that the text is under that licence.
GRANTS = [
    ("(?:licen[sc]ed|released|distributed|published|available) under (?:the )?(?:terms of the )?{}", 3, 1.0),
    ("this (?:work|software|program|file|text|document) is (?:licen[sc]ed )?(?:under|in) the {}", 3, 1.0),
    ("spdx-licen[sc]e-identifier: ?{}", 3, 1.0),
    ("{}", 1, 0.6),
]


def _version(number: str) -> str:
    """The version after a name: 2.0 is also written 2, v2 or "version 2"."""
    digits = number.removesuffix(".0").replace(".", r"\.")
    zero = r"(?:\.0)?" if number.endswith(".0") else ""
    return rf"(?:,? ?-?(?:version |v\.? ?)?{digits}{zero})(?![0-9]|\.[0-9])"


def signatures() -> list[tuple[str, str, str, int, float]]:
    """(keyword, pattern, label, priority, confidence) of every rule, most specific first."""
    named = [
        (label, keyword, name, versions) for label, keyword, names, versions in FAMILIES for name in names
    ] + [
        (f"cc-{short}", keyword, name, CC_VERSIONS)
        for short, long in CC_TERMS.items()
        for keyword, name in (
            ("cc by", f"cc {short}(?!-[a-z])"),
            ("cc-by", f"cc-{short}(?!-[a-z])"),
            ("creative commons", f"creative commons {long.replace('-', '[ -]')}(?!-[a-z])"),
        )
    ]
    rules = []
    for sentence, priority, confidence in GRANTS:
        for label, keyword, name, versions in named:
            rules += [
                (keyword, sentence.format(name + _version(v)), f"{label}-{v}", priority + 1, confidence) for v in versions
            ]
            if name != "apache":
                rules.append((keyword, sentence.format(name), label, priority, confidence))
    rules.append(("copyright", r"copyright (?:\(c\) |© )?[0-9]{4}", "copyright", 1, 0.4))
    rules.append(("rights reserved", "(?:all|some) rights reserved", "reserved", 1, 0.4))
    # A space stands for any white space, an optional one for none as well.
    spaced = lambda p: re.sub(r" (\??)", lambda m: r"[ \t\r\n]*" if m[1] else r"[ \t\r\n]+", p)
    return [(k, rf"(?i)(?<!{WORD}){spaced(p)}(?!{WORD})", n, i, c) for k, p, n, i, c in rules]


def _phrase(words: str) -> str:
    return rf"(?i)(?<!{WORD})" + f"{BETWEEN}+".join(words.split(" ")) + rf"(?!{WORD})"


def _n_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{WORD}++")).cast("long")


def phrase_places(docs: DataFrame) -> DataFrame:
    """(row, body, plain, n_words, n_base, first_word, last_word, base_labels array) of each document."""
    df = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(docs["text"], F.lit("")).alias("body"))
    df = df.withColumn("n_words", _n_words(F.col("body")))
    df = df.withColumn("plain", F.regexp_replace(F.lower("body"), SPACES, " "))
    for k, phrase in enumerate(PHRASES):
        found = F.contains("plain", F.lit(phrase.split(" ")[-2])) & F.col("body").rlike(_phrase(phrase))
        df = df.withColumn(f"rest{k}", F.when(found, F.split("body", _phrase(phrase), -1)))
    n, first, last, labels = [], [], [], []
    for k, (phrase, label) in enumerate(PHRASES.items()):
        rest = F.col(f"rest{k}")
        n.append(F.coalesce(F.size(rest) - 1, F.lit(0)))
        first.append(_n_words(F.get(rest, F.lit(0))))
        last.append(F.col("n_words") - _n_words(F.get(rest, F.size(rest) - 1)) - len(phrase.split(" ")))
        labels.append(F.when(rest.isNotNull(), F.lit(label)))
    return df.select(
        "row",
        "body",
        "plain",
        "n_words",
        sum(n[1:], n[0]).cast("long").alias("n_base"),
        F.least(*first).alias("first_word"),
        F.greatest(*last).alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base_labels"),
    )


def _places(text: Column, pattern: Column) -> Column:
    """Start and end of each match, in characters."""
    steps = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, match: F.struct(F.char_length(gap).alias("gap"), F.char_length(match).alias("match")),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("places"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.coalesce(x["match"], F.lit(0))
        place = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(
            end.alias("at"), F.when(x["match"].isNull(), done["places"]).otherwise(F.concat(done["places"], F.array(place))).alias("places")
        )

    return F.aggregate(steps, start, step, lambda done: done["places"])


def _detections(body: Column, keywords: Column) -> Column:
    """All matches of the signatures with one of the keywords, in order of their start."""
    rules = F.from_json(
        F.lit(json.dumps([dict(zip(FIELDS, rule)) for rule in signatures()])),
        "array<struct<keyword:string,pattern:string,label:string,priority:int,confidence:double>>",
    )
    live = F.filter(rules, lambda r: F.array_contains(keywords, r["keyword"]) & F.rlike(body, r["pattern"]))

    def found(rule: Column) -> Column:
        return F.transform(
            _places(body, rule["pattern"]),
            lambda p: F.struct(
                p["start"].alias("start"),
                (-p["end"]).alias("before"),
                (-rule["priority"]).alias("rank"),
                rule["label"].alias("label"),
                rule["confidence"].alias("confidence"),
            ),
        )

    return F.sort_array(F.flatten(F.transform(live, found)))


def _outermost(found: Column) -> Column:
    """(labels, score) of the detections that lie in no other of the same or a higher priority.

    Along the starts, one running end for each priority tells whether a detection is covered.
    """
    levels = range(1, 5)
    start = F.struct(
        *[F.lit(-1).alias(f"end{p}") for p in levels],
        F.array().cast("array<string>").alias("labels"),
        F.lit(0.0).alias("score"),
    )

    def step(done: Column, d: Column) -> Column:
        end, priority = -d["before"], -d["rank"]
        reach = F.coalesce(*[F.when(priority == p, done[f"end{p}"]) for p in levels])
        covered = reach >= end
        return F.struct(
            *[F.when(priority >= p, F.greatest(done[f"end{p}"], end)).otherwise(done[f"end{p}"]).alias(f"end{p}") for p in levels],
            F.when(covered, done["labels"]).otherwise(F.array_union(done["labels"], F.array(d["label"]))).alias("labels"),
            F.when(covered, done["score"]).otherwise(F.greatest(done["score"], d["confidence"])).alias("score"),
        )

    return F.aggregate(found, start, step, lambda done: F.struct(done["labels"].alias("labels"), done["score"].alias("score")))


def scan(docs: DataFrame) -> DataFrame:
    """The phrase counts of each document, its licence labels and a score from 0 to 1.

    The score is the confidence of the surest notice: 1 for a grant, less for a mere mention.
    A null or empty text has no words, no labels and the score 0.
    """
    keywords = sorted({rule[0] for rule in signatures()})
    df = phrase_places(docs)
    df = df.withColumn("keywords", F.array_compact(F.array(*[F.when(F.contains("plain", F.lit(k)), F.lit(k)) for k in keywords])))
    df = df.drop("plain").withColumn(
        "notice", F.when(F.size("keywords") > 0, _outermost(_detections(F.col("body"), F.col("keywords"))))
    )
    labels = F.array_union("base_labels", F.coalesce("notice.labels", F.array().cast("array<string>")))
    return df.select(
        "row",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.sort_array("base_labels"), ",").alias("base_labels"),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.greatest(F.coalesce("notice.score", F.lit(0.0)), F.when(F.size("base_labels") > 0, 0.4).otherwise(0.0)).alias("score"),
    )


def run_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    return scan(table(spark, tables_dir, "documents")).select(F.col("row.doc_id").alias("doc_id"), "*").drop("row")
