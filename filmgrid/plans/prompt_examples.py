"""Solved questions as examples for the SQL-generating prompt, chosen for each question by shared words.

Questions differ from each other mostly in names and numbers, so they have few distinct sets of
words. Only these sets are compared, and only those that share a word; each question then
takes the examples of its own set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmgrid.operators import top_n_per_group
from filmgrid.sources.warehouse import RawTables


def _found(pattern: str):
    """The distinct matches of a pattern in a question, sorted."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("natural_language"), F.lit(f"({pattern})"), 1)))


def select_prompt_examples(spark: SparkSession, root, k: int = 6) -> DataFrame:
    """The ``k`` solved questions most similar to each question: question_id, example_rank, example_id, similarity.

    Similarity is the share of words that two questions have in common, whatever their
    order, letter case and punctuation. A question with the same words and numbers would
    give the answer away and is no example; of questions with equal words one is taken.
    Ties go to the smaller id.
    """
    raw = root if isinstance(root, RawTables) else RawTables(spark, root)
    questions = raw["eval_questions"].where(F.col("natural_language").rlike("\\S"))
    questions = questions.select("id", "sql_expected", _found("\\p{L}+").alias("words"), _found("[0-9]+").alias("numbers"))
    solved = questions.where("sql_expected is not null").groupBy("words", "numbers").agg(F.min("id").alias("id"))
    # Two questions of a set are enough: one of them has other numbers than any question has.
    patterns = top_n_per_group(solved, ["words"], [F.col("id").asc()], 2).groupBy("words").agg(
        F.array_sort(F.collect_list(F.struct("id", "numbers"))).alias("solved"))
    asked = questions.select(F.col("words").alias("own")).distinct()
    shared = asked.withColumn("word", F.explode("own")).join(patterns.withColumn("word", F.explode("words")), "word").groupBy("own", "words", "solved").agg(F.count("*").alias("n"))
    similar = shared.withColumn("similarity", F.col("n") / (F.size("own") + F.size("words") - F.col("n")))
    best = top_n_per_group(similar, ["own"], [F.col("similarity").desc(), F.col("solved")[0]["id"].asc()], k + 1, "place")
    best = best.groupBy("own").agg(F.array_sort(F.collect_list(F.struct("place", "similarity", "words", "solved"))).alias("best"))
    usable = F.expr("filter(transform(best, b -> struct(b.similarity as similarity, "
                    "get(filter(b.solved, s -> b.words <> words or s.numbers <> numbers), 0).id as id)), b -> b.id is not null)")
    chosen = questions.join(best, F.col("words") == F.col("own")).select(F.col("id").alias("question_id"), F.posexplode(F.slice(usable, 1, k)).alias("at", "example"))
    return chosen.select("question_id", (F.col("at") + 1).cast("int").alias("example_rank"), F.col("example.id").alias("example_id"), "example.similarity")
