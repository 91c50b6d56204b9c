"""Jobs over the corpus tables in one folder: each applies an operation to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import (
    language_id,
    merkle,
    mixing,
    near_duplicates,
    packing,
    phrases,
    quality_rules,
    repeated_passages,
    toxicity,
    url_rules,
    vector_duplicates,
    vector_search,
)
from tollgate.session import read_table

# Which parts of the web to take: verdict, host, beginning of the path.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(n: int, held_out: int) -> Column:
    """Whether a document is held out of learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n == held_out, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return quality_rules.judged(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and spans of every document, by a model learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(~_fold(3, 1)))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _fold(3, 1).alias("held_out"), "lang_pred", "score", "spans")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too, as a digest."""
    rows = repeated_passages.without_repeats(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 1024."""
    return packing.pack(packing.tokenized_pieces(read_table(spark, data_dir, "documents"), tokenizer_file()))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to show how often, and where in the mixture; sources are weighed by tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    tokens = packing.token_count(spark, tokenizer_file())("text")
    return mixing.mixed(docs, tokens=tokens).select("doc_id", "source", "mix_pass", "mix_place")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of similar documents and number of links of every document."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("row"), "text")
    return near_duplicates.similar_documents(docs).select(F.col("row").alias("doc_id"), "class_id", "n_links")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_rules.judge(read_table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model learned from three quarters of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels.where(~_fold(4, 2))))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", _fold(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "used", "quoted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every vector among those that point almost the same way."""
    return vector_duplicates.linked(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), least=100, top=2000)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document against the root of the table, tried on a copy in which some were altered.

    In the copy, ``n_chars`` is one more wherever 7 divides the checksum of the document's id.
    """
    doc_id, source, lang, n_chars, text = (F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text"))
    altered = (F.crc32(doc_id.cast("string")) % 7 == 0) & n_chars.isNotNull()
    leaf = merkle.digest(doc_id, source, lang, n_chars, text)
    claimed = F.when(altered, merkle.digest(doc_id, source, lang, n_chars.cast("decimal(20)") + 1, text)).otherwise(leaf)
    docs = read_table(spark, data_dir, "documents")
    proven = merkle.proofs(docs.select(lang.alias("tree"), doc_id.alias("id"), leaf.alias("leaf"), claimed.alias("claimed")))
    return proven.withColumnRenamed("id", "doc_id")
