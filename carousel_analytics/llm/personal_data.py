"""Personal data in free text: fixed formats, and identifiers found by the company they keep.

E-mail addresses, IP addresses, payment cards and international phone numbers have formats that
a regular expression and a check recognise.  These finds are the seeds of a search for
identifiers written in other ways.  Seeds induce lexical patterns: the two words before them.
Every run of words with a digit or an @ is an instance, and the patterns it occurs behind link
it to a bipartite graph of patterns and instances.  Scores are passed back and forth over that
graph: a pattern is as good as the instances it introduces, an instance as good as the patterns
that introduce it.  Instances that look unlike a pattern's seeds speak against it.  Instances that end
above the threshold behind a trusted pattern are new finds of the kind that the pattern introduces.
They are found wherever they stand, and are seeds of further patterns.

Long keys in hexadecimal digits are seeds too.  They are reported as secrets only behind words, such as
"token =", that turn out to introduce such keys.

Offsets count characters (code points) from 0, and ends are exclusive.  A null or empty text
has no finds.  Only DataFrame functions are used.  The texts are read once and never shuffled:
what moves are counts of (pattern, instance) pairs and the few spans that were found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carousel_analytics.llm.storage import stored, table

KINDS = ["email", "ip", "card", "phone"]
ALL_KINDS = [*KINDS, "secret"]

#: A match starts where its run of characters starts or where the last match ended, so that a
#: long run that fits nothing is read once and not once for each of its characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?+[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

#: Neighbouring words of which each has a digit or an @.
INSTANCE = r"(?:\G|(?<!\S))[^\s0-9@]*+[0-9@]\S*+(?: [^\s0-9@]*+[0-9@]\S*+)*+"

#: The last two words of a text that ends in white space.
TWO_WORDS = r"(?<!\S)(\S++\s++\S++)\s++$"

#: A key in hexadecimal digits.  Many of these are no secrets but name versions or files, so they only count
#: behind words that introduce many of them.
KEY = r"^[^0-9A-Za-z]*(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{32,}[^0-9A-Za-z]*$"

MIN_SEEDS = 5  # different seeds that a pattern must introduce
MIN_SCORE = 0.8
MIN_CHARS = 5  # letters and digits of an identifier; years and small numbers have fewer
MIN_SHARE = 0.05  # of the patterns before an identifier that must be trusted
SETTLED = 0.001  # change of a score that no longer counts


def places(text: Column, pattern: str, words_before: bool = False) -> Column:
    """(start, end, match, before) of each leftmost match that overlaps no earlier one.

    On demand, ``before`` is the two words in front of it, where an earlier match counts as the word #.
    """
    gaps = F.split(text, pattern, -1)
    if words_before:
        words = lambda gap, i: F.regexp_extract(F.when(i > 0, F.concat(F.lit("#"), gap)).otherwise(gap), TWO_WORDS, 1)
        gaps = F.transform(gaps, lambda gap, i: F.struct(F.char_length(gap).alias("n"), words(gap, i).alias("before")))
    else:
        gaps = F.transform(gaps, lambda gap: F.struct(F.char_length(gap).alias("n"), F.lit("").alias("before")))
    steps = F.zip_with(
        gaps,
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(gap["n"].alias("gap"), gap["before"].alias("before"), match.alias("match")),
    )
    kind = "array<struct<start:int,end:int,match:string,before:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("places"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.coalesce(F.char_length(x["match"]), F.lit(0))
        place = F.struct(begin.alias("start"), end.alias("end"), x["match"].alias("match"), x["before"].alias("before"))
        added = F.when(x["match"].isNull(), done["places"]).otherwise(F.concat(done["places"], F.array(place)))
        return F.struct(end.alias("at"), added.alias("places"))

    return F.aggregate(steps, start, step, lambda done: done["places"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks the others: every second one from the right counts double."""
    n = F.char_length(digits)

    def worth(i: Column) -> Column:
        x = F.substring(digits, n - i, F.lit(1)).cast("int") * (1 + i % 2)
        return F.when(x > 9, x - 9).otherwise(x)

    total = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), lambda a, i: a + worth(i))
    return total % 10 == 0


def _spans(text: Column, hint: str, pattern: str, valid=None) -> Column:
    found = places(text, pattern)
    if valid is not None:
        found = F.filter(found, lambda p: valid(p["match"]))
    spans = F.transform(found, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end")))
    return F.when(text.rlike(hint), spans).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def formatted(text: Column) -> dict[str, Column]:
    """The spans of each kind that its format and its check recognise."""
    return {
        "email": _spans(text, "@", EMAIL),
        "ip": _spans(text, r"[0-9]\.[0-9]", IP, lambda m: m.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")),
        "card": _spans(
            text,
            "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]",
            CARD,
            lambda m: F.when(F.char_length(_digits(m)).between(16, 19), _luhn(_digits(m))).otherwise(False),
        ),
        "phone": _spans(text, r"\+[0-9]", PHONE, lambda m: F.char_length(_digits(m)).between(8, 15)),
    }


def occurrences(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, email, ip, card, phone, instances) of each document; instances carry their pattern.

    An instance that a formatted find overlaps has that find's kind, a key is a secret, all others
    have no kind.
    """
    df = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("body"))
    df = df.withColumns(formatted(F.col("body")))
    marked = F.col("body").rlike("[0-9@]")
    df = df.withColumn("runs", F.when(marked, places(F.col("body"), INSTANCE, words_before=True)))

    def instance(run: Column) -> Column:
        overlaps = lambda s: (s["start"] < run["end"]) & (s["end"] > run["start"])
        key = F.when(run["match"].rlike(KEY), F.lit("secret"))
        kind = F.coalesce(*[F.when(F.exists(k, overlaps), F.lit(k)) for k in KINDS], key)
        return F.struct(
            run["start"].alias("start"),
            run["end"].alias("end"),
            F.lower(run["match"]).alias("instance"),
            F.lower(run["before"]).alias("pattern"),
            kind.alias("kind"),
        )

    return df.select("doc_id", "text_hash", *KINDS, F.transform("runs", instance).alias("instances"))


def _links(found: DataFrame) -> DataFrame:
    """(pattern, instance, kind, chars, letters): the distinct pairs, and what the instance looks like."""
    return (
        found.select(F.explode("instances").alias("i"))
        .select("i.*")
        .filter("pattern != ''")
        .groupBy("pattern", "instance")
        .agg(F.max("kind").alias("kind"))
        .withColumn("chars", F.char_length(F.regexp_replace("instance", r"[^\p{L}\p{N}]", "")))
        .withColumn("letters", F.col("instance").rlike(r"\p{L}"))
    )


def _graph(links: DataFrame) -> DataFrame:
    """(pattern, instance, kind, introduces, known, alike) of the patterns that introduce enough seeds.

    An instance is like a pattern's seeds if it has about their length, and letters if they do.
    """
    looks = [F.min("chars").alias("shortest"), F.max("chars").alias("longest"), F.max("letters").alias("some"), F.min("letters").alias("all")]
    seeded = (
        links.filter("kind IS NOT NULL")
        .groupBy("pattern", "kind")
        .agg(F.count(F.lit(1)).alias("n"), *looks)
        .filter(F.col("n") >= MIN_SEEDS)
        .groupBy("pattern")
        .agg(F.max(F.struct("n", "kind", "shortest", "longest", "some", "all")).alias("seeds"))
    )
    length = F.col("chars").between(F.greatest(F.lit(MIN_CHARS), F.col("seeds.shortest") / 2), F.col("seeds.longest") * 2)
    alike = length & F.when(F.col("letters"), F.col("seeds.some")).otherwise(~F.col("seeds.all"))
    return links.join(seeded, "pattern").select(
        "pattern", "instance", "kind", F.col("seeds.kind").alias("introduces"), F.col("kind").isNotNull().alias("known"), alike.alias("alike")
    )


def _trust(graph: DataFrame) -> DataFrame:
    """(pattern, trust) of each pattern, when the scores have settled.

    A pattern's trust is the mean score of its instances, with one doubtful instance added so that
    rare patterns stay low.  Seeds have the score 1, instances that do not look like them 0, and all
    others the trust of their best pattern.  An instance whose best pattern is this one leaves the
    mean as it is, so only those that a better pattern introduces have to be passed on.
    """
    trust = graph.groupBy("pattern").agg(
        F.count_if("known").alias("seeds"), F.count_if(~F.col("known") & ~F.col("alike")).alias("against")
    )
    trust = stored(trust.withColumn("trust", F.col("seeds") / (F.col("seeds") + F.col("against") + 1)), "pattern-trust")
    unseen = graph.filter("alike AND NOT known").select("pattern", "instance")
    several = unseen.groupBy("instance").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("instance")
    shared = stored(unseen.join(several, "instance"), "shared-instances")
    while True:
        now = shared.join(trust.select("pattern", "trust"), "pattern")
        best = now.groupBy("instance").agg(F.max("trust").alias("best"))
        helped = now.join(best, "instance").filter("best > trust").groupBy("pattern")
        helped = helped.agg(F.sum("best").alias("help"), F.count(F.lit(1)).alias("n"))
        mean = (F.col("seeds") + F.coalesce("help", F.lit(0.0))) / (F.col("seeds") + F.col("against") + 1 + F.coalesce("n", F.lit(0)))
        new = trust.withColumnRenamed("trust", "before").join(helped, "pattern", "left").withColumn("trust", mean)
        new = stored(new.select("pattern", "seeds", "against", "before", "trust"), "pattern-trust")
        if new.filter(F.col("trust") - F.col("before") > SETTLED).isEmpty():
            return new.select("pattern", "trust")
        trust = new.drop("before")


def context_finds(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(instance, found_kind) of identifiers wherever they stand, and (pattern, instance, found_kind).

    Instances behind a trusted pattern are finds.  Those that look like its seeds are identifiers
    in any place, unless they mostly stand behind other words, as common numbers do.  They are
    seeds in their turn, and the search goes on until it brings no more of them.  All other finds,
    and keys, count only behind the trusted pattern.
    """
    links = stored(_links(found), "pattern-links")
    everywhere = links.select("instance", F.col("kind").alias("found_kind")).limit(0)
    while True:
        graph = stored(_graph(links), "pattern-graph")
        trust = _trust(graph).filter(F.col("trust") >= MIN_SCORE)
        behind = stored(graph.filter("NOT known").join(trust, "pattern"), "trusted-instances")
        best = F.max(F.struct("trust", "introduces"))["introduces"]
        new = behind.filter("alike").groupBy("instance").agg(best.alias("found_kind"), F.count(F.lit(1)).alias("n"))
        patterns = links.join(new, "instance").groupBy("instance", "found_kind", "n").agg(F.count(F.lit(1)).alias("patterns"))
        new = patterns.filter(F.col("n") >= MIN_SHARE * F.col("patterns")).select("instance", "found_kind")
        new = stored(new, "new-identifiers")
        if new.isEmpty():
            keys = graph.filter("kind = 'secret' AND introduces = 'secret'").join(trust, "pattern")
            columns = ["pattern", "instance", F.col("introduces").alias("found_kind")]
            return everywhere, behind.select(*columns).union(keys.select(*columns))
        everywhere = everywhere.union(new)
        links = links.join(new, "instance", "left").withColumn("kind", F.coalesce("kind", "found_kind")).drop("found_kind")
        links = stored(links, "pattern-links")


def find(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, email, ip, card, phone, more): formatted spans by kind, and those found by context.

    One row for each document; more is an array of (kind, start, end), empty if there are none.  Rows
    that share an id are told apart by their texts.
    """
    found = stored(occurrences(docs), "personal-data")
    everywhere, behind = context_finds(found)
    others = (
        found.select("doc_id", "text_hash", F.explode("instances").alias("i"))
        .filter("i.kind IS NULL OR i.kind = 'secret'")
        .select("doc_id", "text_hash", "i.pattern", "i.instance", "i.start", "i.end")
    )
    columns = ["doc_id", "text_hash", "found_kind", "start", "end"]
    new = (
        others.join(everywhere, "instance")
        .select(*columns)
        .union(others.join(behind, ["pattern", "instance"]).select(*columns))
        .groupBy(F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash"))
        .agg(F.sort_array(F.collect_set(F.struct(F.col("found_kind").alias("kind"), "start", "end"))).alias("more"))
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash"))
    return found.join(new, same, "left").select("doc_id", "text_hash", *KINDS, F.coalesce("more", none).alias("more"))


def _texts(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def _by_kind(kind: str) -> Column:
    """The formatted and the other spans of one kind, by start."""
    own = F.filter("more", lambda s: s["kind"] == kind)
    own = F.transform(own, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return F.array_sort(F.concat(kind, own) if kind in KINDS else own)


def _named(kind: str) -> Column:
    return F.transform(_by_kind(kind), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and all spans of the personal data in every document."""
    found = find(table(spark, tables_dir, "documents"))
    base = F.array_join(F.concat(*[_texts(k, F.col(k)) for k in KINDS]), ",")
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(*[_texts(k, _by_kind(k)) for k in ALL_KINDS]), ",").alias("spans"),
    )


def mask(docs: DataFrame) -> DataFrame:
    """The documents with each find replaced by its kind in brackets; n_chars follows the text.

    Finds that overlap are replaced once, by the kind of the first.  Documents without finds and
    null texts stay as they are.  Rows that share an id, or have none, are masked each by its own finds.
    """
    found = find(docs)
    every = F.array_sort(F.concat(*[_named(k) for k in ALL_KINDS]))
    marks = found.select(F.col("doc_id").alias("marked_id"), F.col("text_hash").alias("marked_hash"), every.alias("marks"))
    marks = marks.filter(F.size("marks") > 0).dropDuplicates(["marked_id", "marked_hash"])
    body = F.col("row.text")

    def step(done: Column, m: Column) -> Column:
        gap = F.substring(body, done["at"] + 1, m["start"] - done["at"])
        new = F.concat(done["text"], gap, F.lit("["), F.upper(m["kind"]), F.lit("]"))
        inside = m["start"] < done["at"]
        return F.struct(
            F.greatest(done["at"], m["end"]).alias("at"), F.when(inside, done["text"]).otherwise(new).alias("text")
        )

    rest = lambda done: F.concat(done["text"], F.substring(body, done["at"] + 1, F.char_length(body)))
    masked = F.aggregate("marks", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step, rest)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"].alias("own_id"), F.xxhash64(docs["text"]).alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("marked_id")) & (F.col("own_hash") == F.col("marked_hash"))
    rows = rows.join(marks, same, "left")
    rows = rows.withColumn("masked", F.when(F.col("marks").isNotNull(), masked).otherwise(body))
    changed = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("marks").isNotNull(), F.char_length("masked").cast("long")).otherwise(F.col("row.n_chars"))
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
