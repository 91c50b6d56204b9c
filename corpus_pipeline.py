"""From raw documents to packed training sequences.

``run`` applies the stages in order. What a stage returns is written before the next one
reads it, so a lost executor never repeats more than one stage. All but the last return the
columns they are given, whatever the names of those they don't use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.sizing import broadcast_if_small
from tollgate.llm import language_id, mixing, near_duplicates, packing, repeated_passages
from tollgate.llm.jobs import tokenizer_file
from tollgate.session import cut_lineage, fresh_dir, read_table


def _given(docs: DataFrame, without: str = "") -> Column:
    """All columns but one in a single column ``given``, by position, so that no name can clash."""
    return F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != without]).alias("given")


def _restored(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns that went into ``given``, those of ``changed`` with new values."""
    return rows.select(*[changed.get(c, F.col("given")[f"c{i}"]).alias(c) for i, c in enumerate(columns)])


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are mostly in one language the corpus names; ``lang`` becomes that language.

    Texts that are less than half like those of the language, or in another script, go.
    """
    model = language_id.fit(docs)
    found = language_id.identify(docs.select("text", _given(docs)), model, keep=("given",), likeness=True)
    found = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 0.5) & (F.col("likeness") >= 0.5))
    return _restored(found, docs.columns, lang=F.col("lang_pred"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones: that with the smallest id."""
    row = F.struct(F.col("doc_id"), F.xxhash64("text").alias("content")).alias("row")
    classes = near_duplicates.similar_documents(docs.select(row, "text"))
    first = cut_lineage(classes.where(F.col("row").eqNullSafe(F.col("class_id"))).groupBy("row").agg(F.count(F.lit(1)).alias("n")))
    rows = docs.select(row, _given(docs))
    single = rows.join(broadcast_if_small(first.where("n = 1").select("row")), "row", "left_semi")
    repeated = rows.join(broadcast_if_small(first.where("n > 1").select("row")), "row", "left_semi").dropDuplicates(["row"])
    return _restored(single.unionByName(repeated), docs.columns)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that occur more than once; documents of which nothing is left go."""
    texts = docs.select("text", _given(docs, without="text"))
    left = repeated_passages.without_repeats(texts, keep=("given",), as_text=True)
    left = left.where((F.col("n_removed") == 0) | (F.trim("kept") != ""))
    return _restored(left, docs.columns, text=F.col("kept"), n_chars=F.length("kept").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, none more than twice as often as those of others.

    Sources are weighed by tokens. The rows come in the order of the mixture.
    """
    rows = docs.select("doc_id", "source", "text", _given(docs, without="text"))
    shown = mixing.mixed(rows, tokens=packing.token_count(spark, tokenizer_file())("text"))
    shown = shown.repartitionByRange("mix_place").sortWithinPartitions("mix_place")
    return _restored(shown, docs.columns, text=F.col("text"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences, each from one stretch of the mixture."""
    return packing.pack(packing.tokenized_pieces(docs, tokenizer_file()), in_order=True)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", no_repeated_passages),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
