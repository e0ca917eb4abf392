"""Keyword taxonomies and the ranked rules derived from them.

Rules are flattened in document order (category, then keyword), keywords are
lower-cased, and a keyword listed more than once keeps the place of its first
listing and the category of its last. ``priority`` numbers the distinct
keywords 1, 2, ... in that order; the smallest matching priority decides a
label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from content_triage.sources.json import is_unparsable, parse_taxonomy


class TaxonomyError(ValueError):
    """The taxonomy holds entries that would make its rules unusable."""


def current_version(taxonomy: DataFrame) -> DataFrame:
    """The row with the highest ``version`` of a (version, document, ...) table."""
    return taxonomy.agg(
        F.max("version").alias("version"),
        F.max_by("document", "version").alias("document"),
    ).where(F.col("version").isNotNull())


def parse_documents(taxonomy: DataFrame) -> DataFrame:
    """(version, threat_categories) of every parsable document."""
    return taxonomy.where(~is_unparsable(F.col("document"))).select(
        "version", parse_taxonomy(F.col("document")).threat_categories.alias("threat_categories")
    )


def flatten_taxonomy(parsed: DataFrame) -> DataFrame:
    """(version, category_pos, keyword_pos, category, keyword) in document order.

    A category without keywords yields nothing.
    """
    categories = parsed.select(
        "version", F.posexplode("threat_categories").alias("category_pos", "c")
    )
    return categories.select(
        "version",
        "category_pos",
        F.col("c.category").alias("category"),
        F.posexplode("c.keywords").alias("keyword_pos", "keyword"),
    )


def taxonomy_problems(taxonomy: DataFrame) -> DataFrame:
    """One row per faulty keyword entry of every version.

    ``problem`` is ``'null'`` (JSON null), ``'empty'`` or ``'blank'`` (spaces
    only), with the category and the 1-based position in its list; a
    document that is not valid JSON gives one ``'unparsable'`` row.
    """
    unparsable = taxonomy.where(is_unparsable(F.col("document"))).select(
        F.col("version").cast("long").alias("version"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("int").alias("position"),
        F.lit("unparsable").alias("problem"),
    )
    entries = flatten_taxonomy(parse_documents(taxonomy))
    problem = (
        F.when(F.col("keyword").isNull(), "null")
        .when(F.col("keyword") == "", "empty")
        .when(F.trim(F.col("keyword"), F.lit(" ")) == "", "blank")
    )
    faulty = entries.select(
        F.col("version").cast("long").alias("version"),
        "category",
        (F.col("keyword_pos") + 1).cast("int").alias("position"),
        problem.alias("problem"),
    ).where(F.col("problem").isNotNull())
    return faulty.unionByName(unparsable)


def resolve_rules(flat: DataFrame) -> DataFrame:
    """(priority, keyword, category) from flattened entries of one document.

    The de-duplication is a group-by on the lower-cased keyword; the ranking
    window then runs over one row per distinct keyword, which is bounded by
    the size of a single taxonomy document.
    """
    place = F.struct("category_pos", "keyword_pos")
    distinct = (
        flat.select(F.lower("keyword").alias("keyword"), "category", place.alias("place"))
        .groupBy("keyword")
        .agg(F.min("place").alias("first"), F.max_by("category", "place").alias("category"))
    )
    ranked = distinct.withColumn("priority", F.row_number().over(Window.orderBy("first")))
    return ranked.select(F.col("priority").cast("int"), "keyword", "category")


def rules_of_current(taxonomy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(document row, rules) of the highest version; raise on faulty entries."""
    current = current_version(taxonomy)
    problems = taxonomy_problems(current).collect()
    if problems:
        listed = ", ".join(
            f"{p.problem} keyword at {p.category!r}[{p.position}]" if p.category is not None else p.problem
            for p in problems[:20]
        )
        raise TaxonomyError(f"taxonomy version {problems[0].version} is unusable: {listed}")
    parsed = parse_documents(current)
    return parsed, resolve_rules(flatten_taxonomy(parsed))


def rules_of_version(taxonomy: DataFrame, version: int) -> DataFrame:
    """The ranked rules of one taxonomy version; raise if it is unusable."""
    chosen = taxonomy.where(F.col("version") == F.lit(version))
    return rules_of_current(chosen)[1]


def previous_valid_version(taxonomy: DataFrame) -> int | None:
    """The highest usable version below the current one, if any.

    Versions are few (one row each), so they are checked one by one."""
    versions = sorted((r.version for r in taxonomy.select("version").distinct().collect()), reverse=True)
    faulty = {r.version for r in taxonomy_problems(taxonomy).select("version").distinct().collect()}
    older = [v for v in versions[1:] if v not in faulty]
    return older[0] if older else None


def unreachable_rules(rules: DataFrame) -> DataFrame:
    """Rules shadowed by a higher-ranked keyword contained in their own keyword.

    Every substring of each keyword is generated and equi-joined to the
    keywords, so the cost grows with keyword length, not with the square of
    the number of rules. ``shadowed_by`` is the smallest-priority such keyword.
    """
    substrings = F.expr(
        "array_distinct(flatten(transform(sequence(1, greatest(char_length(keyword), 1)), "
        "i -> transform(sequence(1, greatest(char_length(keyword) - i + 1, 1)), "
        "n -> substring(keyword, i, n)))))"
    )
    pieces = rules.select("priority", "keyword", "category", F.explode(substrings).alias("piece"))
    shorter = rules.select(
        F.col("priority").alias("by_priority"), F.col("keyword").alias("piece")
    )
    hits = pieces.join(shorter, "piece").where(F.col("by_priority") < F.col("priority"))
    return hits.groupBy("priority", "keyword", "category").agg(
        F.min_by("piece", "by_priority").alias("shadowed_by")
    )
