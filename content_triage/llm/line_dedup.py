"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus.

Lines get MinHash signatures over character shingles. Lines that share a band
of their signatures are candidates, unless sketches of their shingles prove that
they differ too much. Exact Jaccard similarity decides, and one line of each
connected group stays: the first of the smallest document. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from content_triage.llm.components import link_sets, meeting
from content_triage.llm.storage import free_names, in_one_table, stored

#: Nine MinHashes and twelve bands of three, such that any two hashes are together in
#: one band: a pair that agrees in five hashes always shares a band. That finds 99 %
#: of the pairs of similarity 0.8 directly.
HASHES = 9
BANDS = [tuple(3 * x + (slope * x + start) % 3 for x in range(3)) for slope in range(3) for start in range(3)] + [(0, 1, 2), (3, 4, 5), (6, 7, 8)]
#: 64-bit words of a sketch.
SKETCH = 8


def lines_of(documents: DataFrame) -> DataFrame:
    """(doc_id, version, place, item, line) of every line that isn't blank. ``item``
    stands for the line's characters, ``version`` for the document's text."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    return lines.where(F.trim("line") != "").select("doc_id", "version", "place", F.xxhash64("line").alias("item"), "line")


def shingles(lines: DataFrame, characters: int, line: str = "line") -> DataFrame:
    """A row for each shingle of ``line``, with its start ``at`` (1, 3, ...) and hash ``h``,
    beside the other columns. A line shorter than a shingle is one shingle."""
    others = [c for c in lines.columns if c != line]
    # Two bytes a character, so that a shingle is found without a walk from the start.
    units = lines.select(*others, F.encode(line, "UTF-16BE").alias("units"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("units") - 2 * characters + 1, F.lit(1)), F.lit(2))
    return units.select(*others, "units", F.explode(starts).alias("at")).select(*others, "at", F.xxhash64(F.substring(F.col("units"), F.col("at"), F.lit(2 * characters))).alias("h"))


def signatures(lines: DataFrame, characters: int) -> DataFrame:
    """(item, n, m0, m1, ...): how often each distinct line occurs, and its MinHashes."""
    # The least value after an exclusive or with a fixed random number is a
    # random choice among the shingles, a different one for each number.
    least = [F.min(F.col("h").bitwiseXOR(F.xxhash64(F.lit(n)))).alias(f"m{n}") for n in range(HASHES)]
    return shingles(lines.select("item", "line"), characters).groupBy("item").agg(F.count(F.when(F.col("at") == 1, 1)).alias("n"), *least)


def shingle_set(line: str, characters: int) -> Column:
    """The hashes of a line's distinct shingles, those of ``shingles``, as an array."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(F.encode(line, "UTF-16BE")) - 2 * characters + 1, F.lit(1)), F.lit(2))
    # An outer array of one binds the encoded line, so that it is encoded only once.
    return F.array_distinct(F.flatten(F.transform(F.array(F.encode(line, "UTF-16BE")), lambda units: F.transform(starts, lambda at: F.xxhash64(F.substring(units, at, F.lit(2 * characters)))))))


def sketches(lines: DataFrame, characters: int) -> DataFrame:
    """(item, size, s0, s1, ...): the number of distinct shingles of each line (item,
    line), and a sketch in which each of them flips one bit. Two sets differ in at
    least as many shingles as their sketches do in bits."""
    bit = F.expr("shiftleft(1L, cast(h & 63 as int))")
    words = [F.bit_xor(F.when(F.expr(f"pmod(shiftright(h, 6), {SKETCH}) = {n}"), bit).otherwise(F.lit(0).cast("long"))).alias(f"s{n}") for n in range(SKETCH)]
    return lines.select("item", F.explode(shingle_set("line", characters)).alias("h")).groupBy("item").agg(F.count("*").alias("size"), *words)


def may_link(percent: int) -> str:
    """Whether the sketches of x and y leave room for a similarity of ``percent``."""
    apart = " + ".join(f"bit_count(x_s{n} ^ y_s{n})" for n in range(SKETCH))
    return f"{100 + percent} * ({apart}) <= {100 - percent} * (x_size + y_size)"


def compare(pairs: DataFrame, characters: int) -> DataFrame:
    """Sizes of the shingle sets of the pairs (a, b, a_line, b_line) and of what they
    share, and the shingles of a that b lacks."""
    # Lines are much smaller than their sets, so sets are only made where pairs have met.
    sets = pairs.select("a", "b", shingle_set("a_line", characters).alias("a_set"), shingle_set("b_line", characters).alias("b_set"))
    rest = sets.select("a", "b", F.size("a_set").cast("long").alias("a_size"), F.size("b_set").cast("long").alias("b_size"), F.array_except("a_set", "b_set").alias("rest"))
    return rest.select("a", "b", (F.col("a_size") - F.size("rest")).alias("both"), "a_size", "b_size", "rest")


def repeated_lines(documents: DataFrame, characters: int = 8, percent: int = 80) -> DataFrame:
    """(doc_id, version, places): the lines to remove from each document."""
    return in_one_table(lambda: _find_repeated(lines_of(documents), characters, percent), "repeated")


def _find_repeated(lines: DataFrame, characters: int, percent: int) -> DataFrame:
    bands = F.array(*[F.xxhash64(F.lit(n), *[f"m{h}" for h in band]) for n, band in enumerate(BANDS)])
    marked = stored(signatures(lines, characters).select("item", "n", bands.alias("buckets")), "signatures")
    shared = meeting(marked.select(F.explode("buckets").alias("bucket"), "item", (-F.col("n")).alias("rank")))
    # Repeats of a line go before it is shuffled, as far as one task sees them.
    texts = stored(lines.select("item", "line").join(shared.select("item").distinct(), "item", "left_semi").groupBy("item").agg(F.first("line").alias("line")), "lines")

    def compared(pairs: DataFrame) -> DataFrame:
        a, b = (texts.select(F.col("item").alias(x), F.col("line").alias(f"{x}_line")) for x in "ab")
        return compare(pairs.join(b, "b").join(a, "a"), characters)

    # A single shared band is enough: to ask for two would lose 6 % of the pairs of similarity 0.8.
    groups = link_sets(shared, compared, percent, lambda meetings: meetings.select("a", "b").distinct(), may_link(percent), stored(sketches(texts, characters), "sketches"))
    sizes = marked.select("item", "n").join(groups, "item", "left").select("item", "n", F.coalesce("component", "item").alias("component"))
    repeated = sizes.join(sizes.groupBy("component").agg(F.sum("n").alias("all")).where("all > 1").select("component"), "component").select("item", "component")
    found = stored(lines.select("doc_id", "version", "place", "item").join(repeated, "item").select("doc_id", "version", "place", "component"), "repeated")
    first = found.groupBy("component").agg(F.min(F.struct("doc_id", "place", "version")).alias("first"))
    dropped = found.join(first, "component").where(~F.col("first").eqNullSafe(F.struct("doc_id", "place", "version")))
    return dropped.groupBy("doc_id", "version").agg(F.collect_set("place").alias("places"))


def drop_repeated_lines(documents: DataFrame, characters: int = 8, percent: int = 80) -> DataFrame:
    """``documents`` (doc_id, text, ...) without the lines that repeat an earlier one,
    and ``lines_removed`` as a last column, which takes the place of any of that name.

    Two lines repeat each other when their sets of character shingles have a
    Jaccard similarity of ``percent`` or more, or through others that do. Blank
    lines stay, and so do documents that lose all their lines. Null and empty
    texts stay as they are. A row that repeats another in doc_id and text is the
    same document and keeps the same lines. Rows without a doc_id count as earlier than all others.
    """
    columns = [c for c in documents.columns if c != "lines_removed"]
    own, version, dropped = free_names(documents, "_id", "_version", "_places")
    places = repeated_lines(documents, characters, percent).select(F.col("doc_id").alias(own), F.col("version").alias(version), F.col("places").alias(dropped))
    joined = documents.join(places, F.col("doc_id").eqNullSafe(F.col(own)) & (F.xxhash64("text") == F.col(version)), "left")
    kept = f"array_except(sequence(0, size(lines) - 1), {dropped})"
    # An outer array of one binds the split text, so that it is split only once.
    text = F.expr(f"array_join(transform(array(split(text, '\n', -1)), lines -> array_join(transform({kept}, i -> lines[i]), '\n')), '')")
    return joined.select(
        *[F.when(F.col(dropped).isNull(), F.col("text")).otherwise(text).alias("text") if c == "text" else documents[c] for c in columns],
        F.coalesce(F.size(dropped), F.lit(0)).alias("lines_removed"),
    )
