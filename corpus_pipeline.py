"""From raw documents to training tokens, in five stages.

Poor text goes, then copies, then near-copies; what is left is ordered so that all
sources are mixed evenly, and encoded to token ids. Each stage is a function of
(spark, docs, root) that works on all rows that the one before it kept. ``root`` is
the folder with the table ``labels``. All stages but the last return the columns
that they were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmgrid.llm.bpe import encode_texts
from filmgrid.llm.exact_dedup import without_copies
from filmgrid.llm.mixing import mixed
from filmgrid.llm.near_dedup import without_near_copies
from filmgrid.llm.quality import train_quality
from filmgrid.llm.queries import word_vocabulary
from filmgrid.llm.sharing import join_sized, stored
from filmgrid.plans.quality import ensure_checkpoint_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose quality score is under one half."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = train_quality(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return docs.where(model.score(docs["text"]) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Orders the documents so that every stretch has equal shares of all sources that last that long."""
    return mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces each text by its token ids, and adds ``position``, the document's place in the mixture.

    The order of ``docs`` is that of their Parquet files, by name, and of the rows in
    them. Readers take files in another order, so later steps go by ``position``.
    """
    rows = docs.withColumns({"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")})
    before = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored(rows.groupBy("_file").count().select("_file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    rows = join_sized(rows, files, "_file", "inner").withColumn("position", F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")
    coded = encode_texts(rows.repartitionByRange("position").sortWithinPartitions("position"), word_vocabulary())
    return coded.withColumn("n_tokens", F.expr("cast(octet_length(token_ids) div 4 as long)"))


STAGES = [
    ("quality", keep_good_text),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the table ``documents``. Each one's result is written beside the session's checkpoints and read again."""
    ensure_checkpoint_dir(spark)
    work = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
