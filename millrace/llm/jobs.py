"""Runnable jobs over a folder of corpus tables.

Each job reads the whole tables it needs from ``folder`` (``<table>.parquet``),
applies one operator of this package and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config import work_dir
from millrace.llm import alignment, bpe, decontamination, filter_audit, html_extract, line_dedup, ngram_join, quality_ranking
from millrace.llm import substring_dedup, token_records, toxicity, url_filter, vector_search


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Sites and sections with a fixed verdict.
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_extract.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL, by rule or by the classifier."""
    model = url_filter.train_url_model(url_filter.example_urls(spark))
    judged = url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES, model)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text for toxicity, with a model that a fifth of the labelled documents is held out from."""
    docs, fold = _table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5
    model = toxicity.train_from_tables(docs, _table(spark, folder, "labels").where(fold != 0))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text", "lang"), model)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others, on components scaled by 1024."""
    vectors = vector_search.quantized(_table(spark, folder, "embeddings"), 1024)
    return vector_search.top_matches(vectors.where("vec_id % 100 = 0"), vectors, 10)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text; per document the token count and digests of the ids and of the decoded bytes."""
    coded = bpe.encode_and_decode(_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, also with other numbers, names or units."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier one from every text."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 20 words and more that occur earlier; per document the counts and a digest of the kept text."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"), 20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles overlap by at least 90 percent."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"), 3, 90)


def token_file_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as token records, read the files back, and give each document's place and checksum."""
    shards = work_dir(spark, "token_records")
    token_records.write_token_records(_table(spark, folder, "documents"), shards, _tokenizer_file("byte_bpe_50k.json"), 2)
    return token_records.token_positions(token_records.index_token_records(spark, shards, f"{shards}-index"))


#: Filters on whole texts, by what a text fails them for, and the one for repeats of an earlier text.
TEXT_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_symbols > 0",
}
REPEAT_FILTER = "E"


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in every order, by language."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"), TEXT_FILTERS, REPEAT_FILTER)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text for quality, with a ranking that a fifth of the labelled documents is held out from."""
    docs, fold = _table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5
    model = quality_ranking.train_from_tables(docs, _table(spark, folder, "labels").where(fold != 0), 0.3)
    scored = quality_ranking.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model relate in every text."""
    aligned = alignment.align_tokenizers(_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.tiktoken"), _tokenizer_file("piece_bpe_32k.model"))
    return aligned.withColumnRenamed("groups", "groups_sha256")
