"""Each operator over the tables of one folder, with a digest of its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from content_triage.llm import bloom_lm, decontaminate, lattice_dedup, lexical_search, line_dedup, line_quality, ngram_join, packing, repeats, token_files, toxicity
from content_triage.llm.samples import fold
from content_triage.llm.tokens import read_tokenizer
from content_triage.workspace import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), read_tokenizer(spark))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one holds, and a digest of the rest."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are in passages of benchmark items, and which."""
    leaks = decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])
    return leaks.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def documents_like_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share the most telling terms with each benchmark item."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the group of each embedding."""
    return lattice_dedup.similar_vectors(_table(spark, folder, "embeddings"))


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files, read back and summed up."""
    path = work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, read_tokenizer(spark), metadata=("lang", "source"))
    return token_files.checksums(token_files.read_token_files(spark, path))


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that repeat earlier ones."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "lines_removed")


def _decided(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scores.select("doc_id", (fold(folds) == held_out).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, learnt from two thirds of the labels."""
    documents = _table(spark, folder, "documents")
    model = line_quality.learn(documents, _table(spark, folder, "labels"), folds=3, held_out=1)
    return _decided(line_quality.score_quality(documents, model), 3, 1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labels."""
    documents = _table(spark, folder, "documents")
    model = toxicity.learn(documents, _table(spark, folder, "labels"), folds=5, held_out=0)
    return _decided(toxicity.score_toxicity(documents, model), 5, 0)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each document by a model of four fifths of all documents."""
    documents = _table(spark, folder, "documents")
    scores = bloom_lm.score_texts(documents, documents.where(F.coalesce(fold(5) != 1, F.lit(True))))
    return scores.select("doc_id", (fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
