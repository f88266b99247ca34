"""Personal data in texts: fixed patterns, and what their contexts give away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern.  They are also the seeds of a search for identifiers that no pattern
fits, such as a phone number in a local notation.  The words around a seed
form lexical patterns ("call ...").  Patterns and the strings they enclose make
a graph that is scored in rounds: a pattern is as good as the share of its
strings that are known, a string as good as its best pattern.  Strings that
reach the threshold are known in the next round, until a round finds none.

Everything is Spark SQL; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dartboard.llm.tables import staged

KINDS = ("email", "ip", "card", "phone")

# Each pattern starts only where a match can start, and takes runs without
# going back, so that long runs cost time in proportion to their length.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: A whole run of digits, single spaces or hyphens between them, with 13 to 19 digits.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Other words that may identify someone: three digits in a row, or an at sign.
CANDIDATE = r"(?<!\S)\S*?(?:[0-9]{3}|@)(?:[,;:.!?]*+[^\s,;:.!?])*+"
#: Six digits or more in short groups.  Spaces join them up to the first group with another joint, so that listed numbers stay apart.
GROUPS = r"(?<!\S)(?=(?:[ ()./-]{0,3}[0-9]){6})(?:\(?[0-9]{1,4}\)? ){0,7}[0-9]{1,4}(?:[./-][0-9]{1,4}){0,7}(?![0-9A-Za-z])"
#: Words at the end of a context that are identifiers themselves, or no words at all.
_NEIGHBOURS = r"(?:(?<!\S)(?:[^\s\p{L}]++(?!\S)|(?=\S*?(?:[0-9]{3}|@))\S++)\s*+)++$"

_UP_TO_255 = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"

#: The share of known strings that makes a pattern or string good, and the known strings it takes.
CONFIDENT, SUPPORT = 0.8, 5
#: Characters of context that are looked at on each side.
AROUND = 64

SPAN = "struct<kind:int,start:int,end:int,value:string,before:string,after:string>"
#: Kinds of spans that only their contexts can identify, by the pattern that found them.
WORD, GROUPED = -1, -2
#: Results that are added to one array before the next one is begun, as adding to an array copies it.
CHUNK = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often lambdas in ``use`` refer to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _accumulate(items: Column, result: str, step: Callable[[Column, Column], Column]) -> Column:
    """``step(previous result, item)`` for each item in order, in time proportional to their number.

    ``result`` is the type of a result; the one before the first is null.
    """

    def over(every: Column) -> Column:
        def chunk(done, at):
            return F.aggregate(
                F.slice(every, at, F.lit(CHUNK)),
                F.array(done["last"]),
                lambda made, item: F.concat(made, F.array(step(F.element_at(made, -1), item))),
                lambda made: F.struct(F.element_at(made, -1).alias("last"), F.concat(done["parts"], F.array(F.slice(made, F.lit(2), F.size(made)))).alias("parts")),
            )

        begin = F.struct(F.lit(None).cast(result).alias("last"), F.array().cast(f"array<array<{result}>>").alias("parts"))
        return F.aggregate(F.sequence(F.lit(1), F.size(every) + 1, F.lit(CHUNK)), begin, chunk, lambda done: F.flatten(done["parts"]))

    return _once(items, over)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the card checksum."""
    digits = _digits(value)
    twice = F.array(*(F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))

    def add(total, i):
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return total + F.when((F.length(digits) - i) % 2 == 0, digit).otherwise(F.get(twice, digit))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _spans(text: Column, kind: int, pattern: str, sign: str) -> Column:
    """Matches of ``pattern`` in order, where ``text`` has ``sign`` at all.

    The text between the matches gives their places, in code points.  The
    context before a match leaves out other identifiers next to it.
    """

    def between(gaps: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
            lambda m, i: F.struct(
                m.alias("value"),
                F.length(F.get(gaps, i)).alias("skip"),
                F.right(F.get(gaps, i), F.lit(AROUND)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(AROUND)).alias("after"),
            ),
        )

    def place(last, m):
        start = F.coalesce(last["end"], F.lit(0)) + m["skip"]
        context = F.concat(F.coalesce(F.concat(last["before"], F.lit(" ")), F.lit("")), m["before"])
        before = F.right(F.regexp_replace(context, _NEIGHBOURS, ""), F.lit(AROUND))
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(m["value"])).alias("end"), m["value"].alias("value"), before.alias("before"), m["after"].alias("after"))

    placed = _accumulate(_once(F.split(text, pattern, -1), between), SPAN, place)
    return F.when(text.rlike(sign), placed).otherwise(F.array().cast(f"array<{SPAN}>"))


def known_spans(text: Column) -> Column:
    """Spans of the four kinds in ``text``, by kind, then place."""
    return F.concat(
        _spans(text, 0, EMAIL, "@"),
        F.filter(_spans(text, 1, IP, r"[0-9]\.[0-9]"), lambda s: s["value"].rlike(rf"^{_UP_TO_255}(?:\.{_UP_TO_255}){{3}}$")),
        F.filter(_spans(text, 2, CARD, "[0-9][ -]?[0-9]"), lambda s: _luhn(s["value"])),
        F.filter(_spans(text, 3, PHONE, r"\+[0-9]"), lambda s: F.length(_digits(s["value"])).between(9, 15)),
    )


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, base, found`` for every document, arrays of ``kind, start, end``.

    ``kind`` is a place in ``KINDS``; places are code points, the end
    exclusive.  ``base`` has the matches of the patterns, ``found`` what
    contexts add; the two don't overlap.  Null and empty texts have none.
    Rows whose doc_id is null or repeats are documents of their own.  An empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    others = F.concat(_spans(body, WORD, CANDIDATE, "[0-9]{3}|@"), _spans(body, GROUPED, GROUPS, "[0-9][ )./-]+[0-9]"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), known_spans(body).alias("seeds"), others.alias("others"))
    # Numbered before they are written, rows keep their number.
    rows = staged(rows.withColumn("others", _apart(F.col("others"), F.col("seeds"))).withColumn("row", F.monotonically_increasing_id()), "identifiers")
    found = _longest(discover(rows)).groupBy("row").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("found"))
    place = F.transform("seeds", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return rows.select("row", "doc_id", place.alias("base")).join(found, "row", "left").select("doc_id", "base", F.coalesce("found", none).alias("found"))


def _apart(others: Column, seeds: Column) -> Column:
    """The ``others`` that overlap none of ``seeds``, by place.

    Going forth, each span learns how far the seeds before it reach; going
    back, where the next seed starts.
    """
    marked = f"struct<span:{SPAN},edge:int>"

    def forth(last, item):
        reach = F.when(last["span"]["kind"] >= 0, last["span"]["end"])
        return F.struct(item["span"].alias("span"), F.greatest(last["edge"], reach).alias("edge"))

    def back(last, item):
        return F.struct(item["span"].alias("span"), F.when(last["span"]["kind"] >= 0, last["span"]["start"]).otherwise(last["edge"]).alias("edge"))

    ordered = F.sort_array(F.transform(F.concat(others, seeds), lambda s: F.struct(s["start"].alias("start"), s.alias("span"))))
    clear = F.filter(_accumulate(ordered, marked, forth), lambda m: (m["span"]["kind"] >= 0) | m["edge"].isNull() | (m["edge"] <= m["span"]["start"]))
    clear = F.filter(_accumulate(F.reverse(clear), marked, back), lambda m: (m["span"]["kind"] < 0) & (m["edge"].isNull() | (m["span"]["end"] <= m["edge"])))
    return F.when((F.size(others) > 0) & (F.size(seeds) > 0), F.reverse(F.transform(clear, lambda m: m["span"]))).otherwise(others)


def _longest(found: DataFrame) -> DataFrame:
    """``found`` without spans that overlap a longer one, as a group of digits does its whole number.

    Spans of one pattern never overlap.  So only two of the other pattern can
    be longer: the last to start before a span, and the first to end after it.
    """
    forth = Window.partitionBy("row").orderBy("start")
    back = Window.partitionBy("row").orderBy(F.desc("end"))
    length = F.col("end") - F.col("start")
    for pattern in (WORD, GROUPED):
        other = F.when(F.col("pattern") != pattern, F.struct("start", "end"))
        found = found.withColumn(f"before{pattern}", F.max(other).over(forth)).withColumn(f"after{pattern}", F.min(other).over(back))

    def longer(side: str) -> Column:
        o = F.when(F.col("pattern") == WORD, F.col(f"{side}{WORD}")).otherwise(F.col(f"{side}{GROUPED}"))
        return F.coalesce((o["start"] < F.col("end")) & (F.col("start") < o["end"]) & (o["end"] - o["start"] > length), F.lit(False))

    return found.filter(~longer("before") & ~longer("after")).select("row", "kind", "start", "end")


def discover(rows: DataFrame) -> DataFrame:
    """``row, pattern, kind, start, end`` of the ``others`` that the contexts of ``seeds`` identify."""
    seeds = rows.select("row", F.explode("seeds").alias("s")).select("row", "s.*")
    others = rows.select("row", F.explode("others").alias("s")).select("row", "s.*")
    edges = staged(seeds.unionByName(others).select("value", "kind", F.explode(_patterns()).alias("pattern")).distinct(), "context_graph")
    known = edges.filter("kind >= 0").select("value", "kind").distinct()
    unknown = edges.filter("kind < 0").select("value", "pattern")
    sizes = edges.groupBy("pattern").agg(F.count_distinct("value").alias("strings"))
    before, now = -1, known.count()
    while before < now:
        good = (
            edges.select("value", "pattern").distinct().join(known, "value")
            .groupBy("pattern", "kind").agg(F.count("*").alias("known"))
            .filter(F.col("known") >= SUPPORT)
            .join(sizes, "pattern")
            .filter(F.col("known") >= CONFIDENT * F.col("strings"))
        )
        best = F.max_by("kind", F.struct(F.col("known") / F.col("strings"), -F.col("kind")))
        new = unknown.join(good, "pattern").groupBy("value").agg(best.alias("kind"))
        known = staged(known.unionByName(new).distinct(), "known_identifiers")
        before, now = now, known.count()
    return others.withColumnRenamed("kind", "pattern").join(known, "value").select("row", "pattern", "kind", "start", "end")


def _patterns() -> Column:
    """The word before, the two words before, and the words on both sides, lower-cased."""
    before = F.lower(F.regexp_extract("before", r"(\S+)\s*$", 1))
    two = F.lower(F.regexp_extract("before", r"(\S+\s+\S+)\s*$", 1))
    after = F.lower(F.regexp_extract("after", r"^\s*(\S+)", 1))
    forms = F.array(F.concat(before, F.lit(" *")), F.concat(two, F.lit(" * ")), F.concat(before, F.lit(" * "), after))
    return F.when(before != "", forms).otherwise(F.array().cast("array<string>"))
