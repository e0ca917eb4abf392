"""Words that set the articles of a category apart, as candidates for new keywords and as
evidence for articles that hold no keyword."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from content_triage.schemas import BENIGN


def _words() -> Column:
    """The distinct words of ``text``: longest runs of letters, in lower case. Null for a null text."""
    return F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)), F.lower))


def word_counts(labelled: DataFrame) -> DataFrame:
    """(category, word, articles): how many articles of ``labelled`` (text, category) hold each
    word. The empty word stands for all articles of the category.

    A word is a longest run of letters, in lower case, and counts once for each article.
    """
    words = F.array_append(F.coalesce(_words(), F.array().cast("array<string>")), "")
    return labelled.select("category", F.explode(words).alias("word")).groupBy("category", "word").agg(F.count("*").alias("articles"))


def keyword_candidates(counts: DataFrame, ranked: list[tuple[int, str, str]]) -> DataFrame:
    """(category, word, flagged_articles, benign_articles, score) for every word of every flagged
    category in ``counts`` (see :func:`word_counts`), without words that hold a known keyword.

    ``score`` is the logarithm of how much greater the odds of an article to hold the word
    are in the category than among benign articles.
    """
    # One row for each category of the taxonomy.
    totals = {r.category: r.articles for r in counts.where("word = ''").collect()}
    benign = F.coalesce(F.sum(F.when(F.col("category") == BENIGN, F.col("articles"))), F.lit(0))
    flagged = F.collect_list(F.when(F.col("category") != BENIGN, F.struct("category", "articles")))
    words = counts.where("word != ''").groupBy("word").agg(benign.alias("benign_articles"), flagged.alias("flagged"))
    if ranked:
        known = F.array(*[F.lit(keyword) for _, keyword, _ in ranked])
        words = words.where(~F.exists(known, lambda keyword: F.contains("word", keyword)))
    words = words.select("word", "benign_articles", F.explode("flagged").alias("own"))
    size = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair]) if totals else F.create_map().cast("map<string,bigint>")
    a, b, most, others = F.col("own.articles"), F.col("benign_articles"), size[F.col("own.category")], F.lit(totals.get(BENIGN, 0))
    score = F.log((a + 0.5) * (others - b + 0.5) / ((most - a + 0.5) * (b + 0.5)))
    return words.select("own.category", "word", a.alias("flagged_articles"), "benign_articles", score.alias("score"))


def suggest_labels(labelled: DataFrame, counts: DataFrame, ranked: list[tuple[int, str, str]], least: int = 5) -> DataFrame:
    """(row_hash, title, category, log_odds, words): benign articles of ``labelled`` (row_hash,
    title, text, category) that read like those of a flagged category, though neither their
    title nor their text holds one of its keywords.

    ``log_odds`` is how much likelier than benign the category is, by a naive Bayes model of
    the words that at least ``least`` of its articles hold (``counts``, see
    :func:`word_counts`); only articles above 0 are returned, each with its likeliest category.
    ``words`` are the up to five words that speak most for it. Articles without any such
    word, so also those without text, are never suggested.
    """
    known = keyword_candidates(counts, ranked).where(F.col("flagged_articles") >= least)
    sizes = counts.where("word = ''").select("category", F.col("articles").alias("size"))
    others = sizes.where(F.col("category") == BENIGN).agg(F.sum("size")).first()[0] or 0
    # What the absence of all words says; each word that an article does hold then adds its score.
    absent = F.log((F.col("size") - F.col("flagged_articles") + 0.5) * (others + 1) / ((F.col("size") + 1) * (others - F.col("benign_articles") + 0.5)))
    prior = F.log((F.col("size") + 0.5) / (others + 0.5))
    start = known.join(sizes, "category").groupBy("category").agg((F.sum(absent) + F.first(prior)).alias("start"))

    # Only hashes and words are shuffled; titles and texts wait for the few that are suggested.
    unlabelled = labelled.where(F.col("category") == BENIGN).drop("category")
    held = unlabelled.select("row_hash", F.explode(_words()).alias("word")).join(known.select("word", "category", "score"), "word")
    scored = held.groupBy("row_hash", "category").agg(F.sum("score").alias("score"), F.collect_list(F.struct((-F.col("score")).alias("order"), "word")).alias("words"))
    likely = scored.join(start, "category").withColumn("log_odds", F.col("start") + F.col("score")).where("log_odds > 0")

    text = F.lower(F.concat_ws("\n", "title", "text"))
    keyword_found = F.lit(False)
    for _, keyword, category in ranked:
        keyword_found |= (F.col("category") == category) & text.contains(F.lit(keyword))
    best = unlabelled.join(likely, "row_hash").where(~keyword_found).groupBy("row_hash").agg(F.max_by(F.struct("title", "category", "log_odds", "words"), F.struct("log_odds", "category")).alias("best"))
    return best.select("row_hash", "best.title", "best.category", "best.log_odds", F.slice(F.array_sort("best.words"), 1, 5)["word"].alias("words"))
