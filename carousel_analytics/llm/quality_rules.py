"""Quality rules judged together with the record of the host a document comes from.

Every document is measured in one pass.  Two rules hold everywhere: at least 50 words, and at
most half of the words inside repeated three-word windows.  The other limits depend on the
host.  Each host's share of documents that break a limit is shrunk towards the share of all
hosts with a beta prior fitted to the hosts' own rates, so that a host with three documents is
not condemned for one of them.  Hosts whose shrunk share is high get the strict limits, all
others the lenient ones.  A document without symbols and repeated lines passes either way.

Only DataFrame functions are used; the one shuffle carries a few counts for each host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics.llm.storage import table

GAP = r"[ \t\n\x0B\f\r]+"
MIN_WORDS = 50
WINDOW = 3

#: Symbols for each word, and the share of a document's lines that repeat an earlier line.
LENIENT = {"symbols": 0.25, "dup_lines": 0.5}
STRICT = {"symbols": 0.1, "dup_lines": 0.2}
#: Shrunk share of failing documents from which a host's documents meet the strict limits.
DISTRUST = 0.3

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def measure(docs: DataFrame) -> DataFrame:
    """(row, host, n_lines, *MEASURES, base_failed) for each document; row holds all its columns.

    A null text counts as empty.  Words are separated by ASCII white space.
    """
    df = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs["source"].alias("host"),
        F.coalesce(docs["text"], F.lit("")).alias("body"),
    )
    df = df.withColumn("words", F.array_remove(F.split("body", GAP), ""))
    df = df.withColumn(
        "lines",
        F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")),
    )
    windows = F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]),
    )
    df = df.select(
        "row",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW, windows).alias("windows"),
    )
    # Only documents that repeat a window at all pay for the sort that finds where.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn(
        "sorted",
        F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    df = df.withColumn(
        "starts",
        F.sort_array(
            F.transform(
                F.filter(
                    "sorted",
                    lambda x, i: F.coalesce(F.get("sorted", i - 1)["h"] == x["h"], F.lit(False))
                    | F.coalesce(F.get("sorted", i + 1)["h"] == x["h"], F.lit(False)),
                ),
                lambda x: x["i"],
            )
        ),
    )
    covered = _total(
        F.transform("starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW))))
    )
    df = df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # A generator's columns are not put into later filters in place of their names, which would
    # compute the measures again for every mention.
    measures = F.struct("n_lines", *MEASURES, failed.alias("base_failed"))
    return df.select("row", "host", F.inline(F.array(measures)))


def breaks(limits: dict[str, float]) -> Column:
    return (F.col("n_symbols") > limits["symbols"] * F.col("n_words")) | (
        F.col("n_dup_lines") > limits["dup_lines"] * F.col("n_lines")
    )


def host_verdicts(measured: DataFrame) -> DataFrame:
    """(host, n_docs, n_failed, shrunk_rate, distrusted), one row for each host, null included.

    The beta prior matches the mean and the variance of the hosts' failure rates.
    """
    failed = F.col("base_failed") | breaks(STRICT)
    hosts = measured.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.sum(failed.cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("var"))
    mean = F.least(F.greatest(F.col("mean"), F.lit(1e-6)), F.lit(1 - 1e-6))
    weight = F.least(F.greatest(mean * (1 - mean) / F.greatest(F.col("var"), F.lit(1e-9)) - 1, F.lit(2.0)), F.lit(1e4))
    prior = prior.select((mean * weight).alias("alpha"), weight.alias("weight"))
    shrunk = (F.col("n_failed") + F.col("alpha")) / (F.col("n_docs") + F.col("weight"))
    # The prior is one row, so this join adds two columns and no rows.
    return hosts.join(F.broadcast(prior)).select(
        "host", "n_docs", "n_failed", shrunk.alias("shrunk_rate"), (shrunk > DISTRUST).alias("distrusted")
    )


def judge(docs: DataFrame) -> DataFrame:
    """Each document's measures with base_failed, its host's shrunk failure rate and kept."""
    measured = measure(docs)
    hosts = host_verdicts(measured).withColumnRenamed("host", "judged_host")
    judged = measured.join(hosts, measured["host"].eqNullSafe(hosts["judged_host"]), "left")
    broken = F.when(F.col("distrusted"), breaks(STRICT)).otherwise(breaks(LENIENT))
    return judged.withColumn("kept", ~F.col("base_failed") & ~broken)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge(docs).filter("kept").select("row.*")


def run_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(table(spark, tables_dir, "documents"))
    return judged.select(
        F.col("row.doc_id").alias("doc_id"), *MEASURES, "base_failed", "kept", F.col("shrunk_rate").alias("host_failure_rate")
    )
