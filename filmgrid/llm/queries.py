"""Jobs over the tables of a corpus folder: ``documents``, ``labels``, ``embeddings`` and others, as Parquet.

Each job is a function of (spark, root). They apply the operators of this
package with production settings to whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.llm.bpe import encode_texts, read_vocabulary
from filmgrid.llm.exact_dedup import exact_copies
from filmgrid.llm.language import train_language
from filmgrid.llm.language_model import score_texts
from filmgrid.llm.mixing import mixing_slots
from filmgrid.llm.near_dedup import near_copies
from filmgrid.llm.periodic import periodic_runs
from filmgrid.llm.posting_lists import nearest_vectors
from filmgrid.llm.quality import train_quality
from filmgrid.llm.training_order import training_shards
from filmgrid.llm.sharing import BROADCAST_ROWS, stored
from filmgrid.llm.vector_codes import digest, vector_codes
from filmgrid.llm.vectors import near_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _share(of: int) -> Column:
    """A fixed split of documents into ``of`` parts by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def word_vocabulary() -> str:
    """The vocabulary ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every document and decodes it again: token count, and digests of ids and of the decoded text."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    coded = encode_texts(docs, word_vocabulary(), decoded_col="decoded")
    return coded.select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


DUPLICATE_TEXTS_SQL = """
WITH docs AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
       max(doc_id) OVER w AS keep_id,
       count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept,
       sha256(text) AS text_sha256
FROM docs WINDOW w AS (PARTITION BY text)
"""


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups equal document texts; of each group the largest doc_id stays."""
    return exact_copies(_table(spark, root, "documents")).drop("row")


def near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups documents whose five-word shingles have a similarity of 0.8 or more; of each group one stays."""
    return near_copies(_table(spark, root, "documents")).drop("row")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The reading order that takes equal text from all sources: each document's block and slot."""
    return mixing_slots(_table(spark, root, "documents")).drop("row")


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability; a seventh of the documents, marked held_out, is kept from training."""
    docs = _table(spark, root, "documents")
    scored = score_texts(docs, "crc32(cast(cast(doc_id as string) as binary)) % 7 <> 2")
    return scored.select("doc_id", (_share(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as shards in training order, in sequences of 1024 token ids of the word vocabulary, four bytes each."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return training_shards(encode_texts(docs, word_vocabulary()), "doc_id", "token_ids", length=4 * 1024)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links embeddings of a cosine of 0.9 or more and groups them; of each group one stays."""
    return near_vectors(_table(spark, root, "embeddings"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document's quality (1: good); a third of the labels, marked held_out, is kept from training."""
    docs = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").where(_share(3) != 1).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = train_quality(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    scored = docs.select("doc_id", (_share(3) == 1).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicts every document's language from its text; a quarter of the documents, marked held_out, is kept from training."""
    docs = _table(spark, root, "documents")
    known = docs.where(_share(4) != 2).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    model = train_language(docs.select(F.col("doc_id").alias("id"), "text"), known)
    found = docs.select("doc_id", (_share(4) == 2).alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its runs of repeating words, the longest of them, and digests of all runs and of the text without repeats."""
    runs = docs.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as before, -r.period as shorter)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return runs.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight entry numbers, with its squared error and that of all vectors of its label."""
    coded, books = vector_codes(_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    code = F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")))
    coded = stored(coded.select("vec_id", code.alias("code"), "error", "label"))
    labels = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    labels = F.broadcast(labels) if labels.count() <= BROADCAST_ROWS else labels.hint("merge")
    out = coded.join(labels, F.col("label").eqNullSafe(F.col("_label")))
    return out.select("vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other embeddings, by inner product, of every twentieth one."""
    return nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
