"""Removal of passages that repeat across a corpus.

A line ends at a line break or at the end of a sentence; blank lines don't
count.  A rolling hash runs over the lines, each value covering the next few.
Within every stretch of ``min_chars`` letters, the smallest value marks a
boundary.  The content alone chooses it, so a passage that long has the same
boundaries wherever it stands.  Texts meet at equal boundaries: each is laid
beside the text where the boundary occurs first (smallest ``doc_id``, then
furthest up), and their lines are compared byte by byte, from boundary to
boundary and on to both ends of what they share.  Shared runs of ``min_chars``
letters or more are removed from the later text.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.storage import stored, table

MIN_CHARS = 100
_ENDS = ("\n", ". ", "! ", "? ", "。", "！", "？")
_CUT = "\uffff"  # not a character, so hardly any text holds it
_WIDTH = 1 << 31  # lines of a document number fewer


def _lines(text: Column) -> Column:
    """Lines with their ends; joined, they give the text."""
    marked = text
    for end in _ENDS:  # much faster than one regular expression
        marked = F.replace(marked, F.lit(end), F.lit(end + _CUT))
    return F.when(F.contains(text, F.lit(_CUT)), F.split(text, f"(?<={'|'.join(map(re.escape, _ENDS))})")).otherwise(F.split(marked, _CUT))


def _bare(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.rtrim(line, F.lit(" \n\r\t")))


def _filled(text: Column) -> Column:
    """Lines with letters, without their ends."""
    return F.filter(_bare(_lines(text)), lambda line: line != "")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _reach(lengths: Column, i: Column, min_chars: int) -> Column:
    """How many lines from ``i`` on hold ``min_chars`` letters; NULL if all do not."""
    one = F.get(lengths, i)
    two = one + F.get(lengths, i + 1)
    three = two + F.get(lengths, i + 2)
    add = lambda s, n: F.when(s["chars"] >= min_chars, s).otherwise(
        F.struct((s["chars"] + n).alias("chars"), (s["lines"] + 1).alias("lines"))
    )
    start = F.struct(F.lit(0).alias("chars"), F.lit(0).alias("lines"))
    many = F.aggregate(
        F.slice(lengths, i + 1, F.lit(min_chars)), start, add, lambda s: F.when(s["chars"] >= min_chars, s["lines"])
    )
    return F.when(one >= min_chars, 1).when(two >= min_chars, 2).when(three >= min_chars, 3).otherwise(many)


def _reaches(lengths: Column, min_chars: int) -> Column:
    """:func:`_reach` of every line.  Sums over 2, 4 and 8 lines answer it for most without a look at each line."""

    def joined(sums: Column, lines: int) -> Column:
        return F.transform(sums, lambda n, i: n + F.get(sums, i + lines))

    def reach(ones: Column, twos: Column, fours: Column, eights: Column) -> Column:
        def count(n: Column, i: Column) -> Column:
            two, four = F.get(twos, i), F.get(fours, i)
            known = F.when(n >= min_chars, 1).when(two >= min_chars, 2).when(two + F.get(ones, i + 2) >= min_chars, 3)
            known = known.when(four >= min_chars, 4).when(four + F.get(ones, i + 4) >= min_chars, 5)
            six = four + F.get(twos, i + 4)
            known = known.when(six >= min_chars, 6).when(six + F.get(ones, i + 6) >= min_chars, 7)
            return known.when(F.get(eights, i) >= min_chars, 8).otherwise(_reach(ones, i, min_chars))

        return F.transform(ones, count)

    with_eights = lambda x: _bound(joined(x["fours"], 4), lambda e: reach(lengths, x["twos"], x["fours"], e))
    with_fours = lambda t: _bound(F.struct(t.alias("twos"), joined(t, 2).alias("fours")), with_eights)
    return _bound(joined(lengths, 1), with_fours)


def _boundaries(text: Column, min_chars: int) -> Column:
    """Boundaries of a text: ``hash`` over the next lines, and the ``line`` where they start, among the filled ones."""

    def rolled(lengths: Column, hashes: Column) -> Column:
        """The rolling hash covers half of ``min_chars`` letters, so that any stretch holds a value of its own."""

        def value(n: Column, i: Column) -> Column:
            one, two = F.get(hashes, i), F.get(hashes, i + 1)
            # A hash over columns equals that over an array of them, and needs no slice.
            few = F.when(n == 1, F.xxhash64(one)).when(n == 2, F.xxhash64(one, two))
            over = few.otherwise(F.xxhash64(F.slice(hashes, i + 1, n)))
            return F.when(n.isNotNull(), F.struct(over.alias("hash"), i.alias("line"), (i + n).alias("end")))

        return F.transform(_reaches(lengths, (min_chars + 1) // 2), value)

    def smallest(lengths: Column, values: Column) -> Column:
        def within(n: Column, i: Column) -> Column:
            inside = lambda v: F.when(v["end"] <= i + n, v)
            first, second, third = F.get(values, i), inside(F.get(values, i + 1)), inside(F.get(values, i + 2))
            many = F.array_min(F.filter(F.slice(values, i + 1, n), lambda v: v["end"] <= i + n))
            few = F.when(n == 1, first).when(n == 2, F.least(first, second)).when(n == 3, F.least(first, second, third))
            return F.when(n.isNotNull(), few.otherwise(many))

        return F.transform(_reaches(lengths, min_chars), within)

    def chosen(lines: Column) -> Column:
        lengths, hashes = F.transform(lines, F.length), F.transform(lines, lambda line: F.xxhash64(line))
        both = F.struct(lengths.alias("lengths"), hashes.alias("hashes"))
        return _bound(both, lambda x: _bound(rolled(x["lengths"], x["hashes"]), lambda v: smallest(x["lengths"], v)))

    def changes(found: Column) -> Column:
        """Each boundary once: the smallest value only ever moves down the text, so equal ones are neighbours."""
        return F.filter(found, lambda v, i: v.isNotNull() & ~F.get(found, i - 1)["line"].eqNullSafe(v["line"]))

    once = _bound(_bound(_filled(text), chosen), changes)
    return F.transform(once, lambda v: F.struct(v["hash"].alias("hash"), v["line"].alias("line")))


def shared_boundaries(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Where texts run beside earlier ones: ``doc_id``, ``first_doc``, ``shift``, ``begin``, ``end``.

    Lines ``begin`` to ``end`` of ``first_doc`` hold the boundaries that recur in ``doc_id``, ``shift`` lines further down.
    """
    texts = docs.filter("doc_id is not null and text is not null")
    marks = stored(texts.select("doc_id", F.inline(_boundaries(F.col("text"), max(1, min_chars)))))
    wide = lambda value: value.cast("decimal(38,0)")
    keyed = marks.withColumn("key", wide(wide(F.col("doc_id")) * F.lit(_WIDTH) + F.col("line")))
    first = keyed.groupBy("hash").agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # Written first, so that Spark can split the rows of a common hash among tasks.
    again = keyed.join(stored(first), "hash").filter("key > first")
    line = F.pmod("first", wide(F.lit(_WIDTH)))
    met = again.select(
        "doc_id", ((F.col("first") - line) / F.lit(_WIDTH)).cast("long").alias("first_doc"), line.cast("int").alias("at"), "line"
    )
    beside = met.groupBy("doc_id", "first_doc", (F.col("line") - F.col("at")).alias("shift"))
    return beside.agg(F.min("at").alias("begin"), F.max("at").alias("end"))


def _with_surroundings(lines: Column, begin: Column, end: Column, min_chars: int) -> Column:
    """Lines ``begin`` to ``end`` and as many around them as a shared passage can have beyond its outer boundaries."""

    def around(lengths: Column) -> Column:
        before = F.reverse(F.slice(lengths, F.greatest(begin - min_chars, F.lit(0)) + 1, F.least(begin, F.lit(min_chars))))
        above = F.coalesce(_reach(before, F.lit(0), min_chars), begin)
        below = F.coalesce(_reach(lengths, end + 1, min_chars), F.size(lengths) - end - 1)
        start = F.greatest(begin - above, F.lit(0))
        return F.struct(start.alias("start"), F.slice(lines, start + 1, end + 1 + below - start).alias("lines"))

    return _bound(F.transform(lines, F.length), around)


def _shared_runs(own: Column, source: Column, min_chars: int) -> Column:
    """Runs of the ``own`` filled lines, first and last, that equal those of ``source`` and hold ``min_chars`` letters."""
    skipped = F.greatest(-source["start"], F.lit(0))
    start = source["start"] + skipped
    theirs = F.slice(source["lines"], skipped + 1, F.size(source["lines"]))
    equal = F.zip_with(F.slice(own, start + 1, F.size(theirs)), theirs, lambda a, b: F.coalesce(a == b, F.lit(False)))

    def runs(same: Column) -> Column:
        at = lambda i: F.coalesce(F.get(same, i), F.lit(False))
        edge = lambda step: F.filter(F.transform(same, lambda s, i: F.when(s & ~at(i + step), i)), lambda i: i.isNotNull())
        return F.zip_with(edge(-1), edge(1), lambda a, b: F.struct((start + a).alias("first"), (start + b).alias("last")))

    letters = lambda r: F.aggregate(
        F.slice(own, r["first"] + 1, r["last"] - r["first"] + 1), F.lit(0), lambda n, line: n + F.length(line)
    )
    return F.filter(_bound(equal, runs), lambda r: letters(r) >= min_chars)


def _without(text: Column, sources: Column, min_chars: int) -> Column:
    """``text`` without the lines it shares with ``sources``, and how many went, blank ones between them included."""

    def kept(lines: Column, bare: Column) -> Column:
        own = F.filter(bare, lambda line: line != "")
        places = F.filter(F.transform(bare, lambda line, i: F.when(line != "", i)), lambda i: i.isNotNull())
        runs = _bound(own, lambda o: F.flatten(F.transform(sources, lambda s: _shared_runs(o, s, min_chars))))
        gone = _bound(
            places, lambda p: F.flatten(F.transform(runs, lambda r: F.sequence(F.get(p, r["first"]), F.get(p, r["last"]))))
        )
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return _bound(
            left,
            lambda k: F.struct(
                F.array_join(F.transform(k, lambda i: F.get(lines, i)), "").alias("text"),
                (F.size(lines) - F.size(k)).alias("removed"),
            ),
        )

    both = lambda lines: F.struct(lines.alias("lines"), _bare(lines).alias("bare"))
    return _bound(_bound(_lines(text), both), lambda x: kept(x["lines"], x["bare"]))


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``removed_lines`` (int).

    The first occurrence stays.  NULL and empty texts, and rows with a NULL
    ``doc_id``, come back unchanged.  Rows that share a ``doc_id`` count as one
    document: equal ones all keep their text.
    """
    min_chars = max(1, min_chars)
    beside = stored(shared_boundaries(docs, min_chars))
    # A text has no more different stretches than its own lines allow, however many copies ask for them.
    wanted = beside.groupBy(F.col("first_doc").alias("doc_id")).agg(F.collect_set(F.struct("begin", "end")).alias("wanted"))
    known = docs.filter("doc_id is not null")
    cut_out = lambda lines: F.transform(
        "wanted",
        lambda w: F.struct(
            w["begin"].alias("begin"), w["end"].alias("end"), _with_surroundings(lines, w["begin"], w["end"], min_chars).alias("part")
        ),
    )
    parts = known.select("doc_id", "text").join(wanted, "doc_id").select(
        F.col("doc_id").alias("first_doc"), F.inline(_bound(_filled(F.col("text")), cut_out))
    )
    source = F.struct((F.col("part.start") + F.col("shift")).alias("start"), F.col("part.lines").alias("lines"))
    sources = beside.join(parts, ["first_doc", "begin", "end"]).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(source).alias("_sources")
    )
    joined = known.join(sources, known["doc_id"] == sources["_id"], "left")
    edited = joined.withColumn("_edited", F.when(F.col("_sources").isNotNull(), _without(known["text"], F.col("_sources"), min_chars)))
    new_text = F.when(F.col("_edited").isNotNull(), F.col("_edited.text")).otherwise(known["text"])
    columns = [c for c in docs.columns if c != "removed_lines"]
    cut = edited.select(*(new_text.alias(c) if c == "text" else known[c] for c in columns), F.coalesce("_edited.removed", F.lit(0)).alias("removed_lines"))
    return cut.union(docs.filter("doc_id is null").select(*columns, F.lit(0).alias("removed_lines")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the passages removed that stand in an earlier one."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
