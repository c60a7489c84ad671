r"""Personal data in text, and the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern.  Hiding them is not enough where other words reveal them: if a name
or place stands in the documents with one address and hardly anywhere else, a
reader can guess the address from it.  Corpus counts measure this.  For a
protected value ``v`` and a term ``t``, the share of documents with ``t`` that
hold ``v`` estimates how likely ``v`` is, given ``t``.  A term that leaves less
than ``bits`` of uncertainty, with ``support`` different surroundings as
evidence, is reported as a span of kind ``term`` wherever it stands in the
documents that hold ``v``.  Common words have a low share, so no length is asked.

Terms are words.  Scripts written without spaces have no word borders to go by;
there every two neighbouring characters are a term, and those that overlap are
reported as one span.

All steps are DataFrame expressions.  Patterns use possessive repeats, which
neither recurse nor rescan, so long runs of word characters stay cheap.

Spans are in code points with an exclusive end.  Nulls and empty texts have
none; equal rows share one result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.session import stage

#: How each kind begins and goes on; a match starts where none of the class before it does.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be tried.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = (*PATTERNS, "term")
_JOINED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: Characters of scripts without spaces between words, and of all others.
DENSE = rf"[\p{{L}}\p{{M}}&&[{_JOINED}]]"
SPACED = rf"[\p{{L}}\p{{M}}&&[^{_JOINED}]]"
#: The first group is the term; of dense scripts, one character is passed at a time.
TERM = rf"(?=({SPACED}++|{DENSE}{{2}}|(?<!{DENSE}){DENSE}))(?:{SPACED}++|{DENSE})"
_BEGIN = rf"(?:(?<!{SPACED})(?={SPACED})|(?<!{DENSE})(?={DENSE}))"
_END = rf"(?:(?<={SPACED})(?!{SPACED})|(?<={DENSE})(?!{DENSE}))"
#: Characters on each side of a value that count as its surroundings.
NEAR = 40
#: Terms on each side of a term that count as its surroundings.
BESIDE = 5
#: Matches that are placed one after the other, and characters of a piece of text; both keep work on long texts in proportion.
RUN, PIECE = 256, 4096
_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"
SPAN = "struct<kind:string,start:long,end:long,value:string>"
_FOUND = "array<struct<start:long,end:long,value:string>>"


def matches(text: Column, pattern: str | Column) -> Column:
    """Start, end and value of every match, left to right without overlaps."""
    split = F.concat(F.lit(r"\G((?s:.*?))("), pattern if isinstance(pattern, Column) else F.lit(pattern), F.lit(")"))
    parts = F.arrays_zip(
        F.regexp_extract_all(text, split, F.lit(1)).alias("gap"), F.regexp_extract_all(text, split, F.lit(2)).alias("value"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.char_length(part["value"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(
            F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))).alias("spans"))

    def since(at: Column) -> Column:
        return F.struct(at.cast("long").alias("at"), F.array().cast(_FOUND).alias("spans"))

    def placed(parts: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), ((F.size(parts) - 1) / RUN).cast("int")), lambda k: F.slice(parts, k * RUN + 1, F.lit(RUN)))
        return F.aggregate(runs, F.array(since(F.lit(0))), lambda done, run: F.concat(
            done, F.array(F.aggregate(run, since(F.element_at(done, -1)["at"]), add))))

    return F.flatten(F.transform(_with(parts, placed), lambda run: run["spans"]))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _surroundings(text: Column, spans: Column) -> Column:
    """Each span with ``NEAR`` characters on both sides, cut from the pieces of the text that hold them."""
    def cut(pieces: Column, span: Column) -> Column:
        start = F.greatest(span["start"] - NEAR, F.lit(0))
        first, last = (start / PIECE).cast("int"), ((span["end"] + NEAR) / PIECE).cast("int")
        joined = F.array_join(F.slice(pieces, first + 1, last - first + 1), "")
        return F.substring(joined, (start - first * PIECE + 1).cast("int"), (span["end"] - start + NEAR).cast("int"))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _with(pieces, lambda p: F.transform(spans, lambda s: cut(p, s)))).otherwise(F.array().cast("array<string>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the check-digit test of payment cards."""
    digits = F.reverse(_digits(value))

    def weigh(done: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return done + F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weigh) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(13, 19), luhn(value)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def known_forms(text: Column) -> Column:
    """Valid values of all kinds, by kind, then start."""
    found = []
    for kind, pattern in PATTERNS.items():
        found.append(F.when(F.contains(text, F.lit(NEEDS[kind])), _kept(matches(text, pattern), kind)).otherwise(F.array().cast(f"array<{SPAN}>")))
    return F.concat(*found)


def _kept(found: Column, kind: str) -> Column:
    return F.transform(
        F.filter(found, lambda m: _valid(kind, m["value"])),
        lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))


def terms_of(text: Column) -> Column:
    """All terms in order, as written; those inside an e-mail address are part of it and left out."""
    plain = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"], "@")).otherwise(text)
    return F.regexp_extract_all(plain, F.lit(TERM), F.lit(1))


def _places(text: Column, terms: Column, spans: Column) -> Column:
    """Spans of ``terms``, given in lower case, outside the e-mail addresses among ``spans``."""
    forms = F.filter(F.array_distinct(terms_of(text)), lambda w: F.array_contains(terms, F.lower(w)))
    any_of = F.concat(F.lit("(?:"), F.array_join(forms, "|"), F.lit(")"))
    pattern = F.concat(F.lit(f"(?:(?={DENSE}{{2}})(?="), any_of, F.lit(f"){DENSE})++{DENSE}|{_BEGIN}"), any_of, F.lit(_END))
    emails = F.filter(spans, lambda s: s["kind"] == "email")
    outside = F.filter(matches(text, pattern), lambda m: ~F.exists(emails, lambda s: (m["start"] < s["end"]) & (s["start"] < m["end"])))
    found = F.transform(outside, lambda m: F.struct(
        F.lit("term").alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.lower(m["value"]).alias("value")))
    return F.when(F.size(forms) > 0, found)


def _revealing(near: DataFrame, texts: DataFrame, everywhere: DataFrame, most: float, support: int) -> DataFrame:
    """``row`` and ``term`` for each term of a text that reveals a value in it: fewer than ``most`` documents hold the term for each that holds both.

    Values that stand in the same documents are revealed by the same terms, so
    they are counted as one group; a page with thousands of addresses has few.
    Terms too common to reveal any value are dropped before they meet the groups.
    """
    holders = near.select("row", "protected").distinct().groupBy("protected").agg(
        F.count("*").alias("n"), F.bit_xor("row").alias("x"), F.bit_xor(F.xxhash64("row")).alias("y"))
    named = stage(near.join(holders.select("protected", "n", F.xxhash64("n", "x", "y").alias("group")), "protected"), "groups")
    groups = named.select("row", "group", "n").distinct()
    beside = named.select("protected", "group", "around", F.explode(F.array_distinct(F.transform(terms_of(F.col("around")), F.lower))).alias("term")).groupBy(
        "protected", "group", "term").agg(F.countDistinct("around").alias("surroundings")).where(F.col("surroundings") >= support)
    beside = stage(beside.select("group", "term").distinct(), "beside")
    # Each term with the terms around it: copies of a passage are no further evidence.
    terms = texts.join(groups.groupBy("row").agg(F.max("n").alias("widest")), "row").select(
        "row", "widest", F.transform(terms_of(F.col("text")), F.lower).alias("terms"))
    placed = terms.select("row", "widest", F.explode(F.transform("terms", lambda t, i: F.struct(
        t.alias("term"), F.xxhash64(F.slice("terms", F.greatest(i - BESIDE + 1, F.lit(1)), 2 * BESIDE + 1)).alias("place")))).alias("t"))
    terms = stage(placed.groupBy("row", "widest", F.col("t.term").alias("term")).agg(F.min("t.place").alias("place")), "terms")
    # A term reveals nothing if too few of its documents hold any value, or if it has neither places nor surroundings enough.
    held = terms.groupBy("term").agg(F.count("*").alias("held")).join(everywhere, "term").where(F.col("documents") < most * F.col("held"))
    rare = held.join(beside.select("term", F.lit(True).alias("beside")).distinct(), "term", "left").where(
        (F.col("held") >= support) | F.col("beside")).select("term", "documents")
    terms = stage(terms.join(rare, "term").where(F.col("documents") < most * F.col("widest")).drop("widest"), "rare-terms")
    together = terms.join(groups, "row").where(F.col("documents") < most * F.col("n")).groupBy("group", "term", "documents").agg(
        F.count("*").alias("both"), F.countDistinct("place").alias("places")).where(F.col("documents") < most * F.col("both"))
    found = together.join(beside.withColumn("beside", F.lit(True)), ["group", "term"], "left").where((F.col("places") >= support) | F.col("beside"))
    return terms.select("row", "term").join(found.select("group", "term"), "term").join(groups.select("row", "group"), ["row", "group"], "left_semi").select("row", "term")


def find_personal_data(docs: DataFrame, *, bits: float = 1.0, support: int = 3) -> DataFrame:
    """Each row's ``doc_id`` and ``spans`` of kind, start, end and value, by kind, then start."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), text.alias("text"))
    around = _surroundings(F.col("text"), F.col("spans"))
    held = stage(rows.withColumn("spans", known_forms(F.col("text"))).select(
        "doc_id", "row", "spans", around.alias("around"), F.when(F.size("spans") > 0, F.col("text")).alias("text")), "personal")
    near = held.select("row", F.explode(F.arrays_zip("spans", "around")).alias("m")).select(
        "row", F.concat_ws(":", "m.spans.kind", "m.spans.value").alias("protected"), F.col("m.around").alias("around"))
    # A value seen fewer than ``support`` times has no evidence for any term.
    often = near.groupBy("protected").agg(F.count("*").alias("n")).where(F.col("n") >= support).select("protected")
    near = stage(near.join(often, "protected"), "values")
    texts = held.where("text is not null").dropDuplicates(["row"]).select("row", "text")
    everywhere = rows.select(F.explode(F.array_distinct(F.transform(terms_of(F.col("text")), F.lower))).alias("term")).groupBy(
        "term").agg(F.count("*").alias("documents"))
    extra = _revealing(near, texts, everywhere, 2.0**bits, support).groupBy("row").agg(F.collect_set("term").alias("terms"))
    added = F.when(F.col("terms").isNotNull(), _places(F.col("text"), F.col("terms"), F.col("spans")))
    return held.join(extra, "row", "left").select(
        "doc_id", F.concat("spans", F.coalesce(added, F.array().cast(f"array<{SPAN}>"))).alias("spans"))


def generalised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    first = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        new = F.struct(span["end"].alias("at"), F.concat(done["out"], gap, F.lit("["), span["kind"], F.lit("]")).alias("out"))
        return F.when(span["start"] >= done["at"], new).otherwise(done)

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    end = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text)))
    return F.aggregate(ordered, first, add, end)
