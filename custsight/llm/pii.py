"""Personal data in texts: fixed formats first, then what their contexts give away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their
format.  These are the seeds of a bootstrap.  The words beside a seed are lexical
patterns, and a graph links each pattern with the values seen next to it.  In
turns, patterns are scored by how many of their values are known to be of one
kind, and unknown values by the patterns that they appear with.  Values that confident
patterns agree on are reported too, wherever they stand.

Everything runs as DataFrame functions.  Texts are read once; only values that hold
digits or an @ and the words beside them go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custsight.workspace import materialize

KINDS = ("email", "ip", "card", "phone")
#: The formats.  Possessive repeats and the look-behinds keep long runs linear and match the same text.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A cheap test that a text can hold the kind at all.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){15}", "phone": r"\+[0-9]"}
#: White space of any script, inside a character class.
_SPACE = r"\s\x85\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Digits with marks between them, unless they are an IP address.
_GROUP = r"(?![0-9]++\.[0-9]++\.[0-9]++\.[0-9])\(?[0-9]++(?:[()./-]++[0-9]++)*+\)?+"
_GAP = r"[ \u00a0\u2009\u202f]"
#: Two to six such groups with a space between them.  Longer runs are rather rows of numbers.
_GROUPS = (rf"(?<![^{_SPACE}])(?<![0-9)]{_GAP})\+?{_GROUP}(?:{_GAP}{_GROUP}){{1,5}}+"
           rf"(?!{_GAP}\(?[0-9])(?![^{_SPACE}.,;:!?])")
#: Whatever else could be an identifier: groups of digits, or a word.
_VALUE = rf"{_GROUPS}|(?<![^{_SPACE}])[^{_SPACE}0-9@]*+[0-9@][^{_SPACE}]*+"
_SPAN = "array<struct<kind:int,start:int,end:int,value:string>>"
_NEAR = 60
#: How much an unknown value counts against a pattern; one of another kind counts as 1.
_UNKNOWN = 0.25


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """All matches with their places, in characters, from the lengths of matches and of the text between."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        part["value"].alias("value"))
        return F.when(part["value"].isNull(), seen).otherwise(
            F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans")))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(parts, nothing, step, lambda seen: seen["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts twice."""
    reverse = F.reverse(digits)

    def step(total: Column, at: Column) -> Column:
        digit = F.substring(reverse, at, F.lit(1)).cast("int") * (F.lit(2) - at % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), step) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        digits = _digits(value)
        return F.length(digits).between(16, 19) & F.when(F.length(digits).between(16, 19), _luhn(digits))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def known_formats(text: Column) -> Column:
    """The spans of all kinds by kind and start, as an array of (kind, start, end, value)."""
    def of(at: int, kind: str) -> Column:
        found = F.filter(_spans(text, FORMATS[kind], at), lambda span: _valid(kind, span["value"]))
        return F.when(text.rlike(_HINTS[kind]), found).otherwise(F.array().cast(_SPAN))

    return F.concat(*(of(at, kind) for at, kind in enumerate(KINDS)))


def _beside(text: Column, span: Column) -> Column:
    """The words before and after a span, the patterns it is seen with."""
    first = F.greatest(span["start"] - _NEAR, F.lit(0))
    before = F.substring(text, first + 1, span["start"] - first)
    after = F.substring(text, span["end"] + 1, F.lit(_NEAR))
    word = [F.lower(F.regexp_extract(before, rf"([^{_SPACE}]++)[{_SPACE}]*+$", 1)),
            F.lower(F.regexp_extract(after, rf"^[{_SPACE}]*+([^{_SPACE}]++)", 1))]
    return F.array(F.concat(F.lit("< "), word[0]), F.concat(F.lit("> "), word[1]))


def _with_context(text: Column, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
        F.lower(s["value"]).alias("value"), _beside(text, s).alias("patterns")))


def discover(values: DataFrame, min_known: int = 10, min_share: float = 0.9) -> DataFrame:
    """(value, kind) of unknown values that confident patterns agree on.

    ``values`` has ``value``, ``patterns`` and ``kind``, which is -1 where unknown.  A pattern
    is confident of a kind when at least ``min_known`` different known values and a
    ``min_share`` of all its values are of that kind.  Unknown values may well be of
    the kind too, so they count only in part against it.  A value is taken when the
    confident patterns it appears with make its kind likelier than ``min_share``.
    Values taken in one round count as known in the next, until a round takes none.
    """
    links = (values.select("value", "kind", F.explode("patterns").alias("pattern"))
             .where(F.length("pattern") > 2)
             .groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    links = materialize(links, "pii-links")
    found = None
    while True:
        now = links if found is None else links.join(found.withColumnRenamed("kind", "taken"), "value", "left") \
            .select("pattern", "value", F.greatest("kind", F.coalesce("taken", F.lit(-1))).alias("kind"))
        sizes = [F.count_if(F.col("kind") == k).alias(f"n{k}") for k in range(len(KINDS))]
        weight = F.sum(F.when(F.col("kind") == -1, _UNKNOWN).otherwise(1.0)).alias("n")
        scores = now.groupBy("pattern").agg(weight, *sizes)
        best = F.greatest(*(F.struct(F.col(f"n{k}").alias("n"), F.lit(k).alias("kind")) for k in range(len(KINDS))))
        sure = (scores.select("pattern", "n", best.alias("best"))
                .where((F.col("best.n") >= min_known) & (F.col("best.n") >= min_share * F.col("n")))
                .select("pattern", F.col("best.kind").alias("guess"),
                        # One value more that isn't of the kind keeps this below certainty.
                        (F.col("best.n") / (F.col("n") + 1)).alias("share")))
        votes = now.where("kind = -1").join(sure, "pattern").groupBy("value", "guess").agg(
            (1 - F.exp(F.sum(F.log(1 - F.col("share"))))).alias("score"))
        new = (votes.groupBy("value").agg(F.max(F.struct("score", "guess")).alias("best"))
               .where(F.col("best.score") >= min_share)
               .select("value", F.col("best.guess").alias("kind"))).checkpoint()
        if new.isEmpty():
            return new if found is None else found
        found = new if found is None else found.unionByName(new).checkpoint()


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each row of ``docs`` (doc_id, text).

    Returns doc_id, ``known`` and ``spans``: arrays of (kind, start, end) with the
    kind's place in KINDS, sorted by kind and start, end exclusive, in characters.
    ``known`` has what the formats find, ``spans`` also what contexts give away.  Null
    and empty texts have none; repeated rows get the same spans; other columns are ignored.
    """
    text = F.col("text")
    docs = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    docs = docs.withColumn("known", F.when(text.rlike("[0-9@]"), known_formats(text))
                           .otherwise(F.array().cast(_SPAN)))
    other = F.filter(_spans(text, _VALUE, -1), lambda s: ~F.exists(
        F.col("known"), lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    other = F.when(text.rlike("[0-9@]"), other).otherwise(F.array().cast(_SPAN))
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
                       F.xxhash64("text").alias("key"), F.transform("known", _place).alias("known"),
                       F.concat(_with_context(text, F.col("known")), _with_context(text, other)).alias("values"))
    docs = materialize(docs, "pii-values")
    values = docs.select("id", "key", F.explode("values").alias("v")).select("id", "key", "v.*")
    found = discover(values)
    more = (values.where("kind = -1").drop("kind").join(found, "value")
            .groupBy("id", "key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more")))
    return docs.join(more, ["id", "key"], "left").select(
        "doc_id", "known", F.array_sort(F.concat(
            "known", F.coalesce("more", F.array().cast("array<struct<kind:int,start:int,end:int>>")))).alias("spans"))


def _place(span: Column) -> Column:
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def summarize(found: DataFrame) -> DataFrame:
    """Counts by kind, a checksum of the known spans and all spans as text (kind:start:end, ...)."""
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("known")), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
