"""Prompt examples against a comparison of all questions."""

import re

import pytest
from conftest import data_dir

from filmgrid.plans.prompt_examples import select_prompt_examples
from filmgrid.sources.warehouse import RawTables


def expected(rows, k=6):
    asked = []
    for r in rows:
        if r.natural_language and r.natural_language.strip():
            text = r.natural_language.lower()
            asked.append((r.id, frozenset(re.findall(r"[^\W\d_]+", text)), frozenset(re.findall("[0-9]+", text)), r.sql_expected))
    out = set()
    for q, words, numbers, _ in asked:
        best = {}
        for e, other, digits, sql in asked:
            if sql is not None and words & other and (words, numbers) != (other, digits):
                best[other] = min(e, best.get(other, e))
        ranked = sorted((-len(words & w) / len(words | w), e) for w, e in best.items())[:k]
        out |= {(q, i + 1, e, -s) for i, (s, e) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_examples_equal_a_comparison_of_all(spark, sf):
    raw = RawTables(spark, data_dir(sf))
    got = [tuple(r) for r in select_prompt_examples(spark, raw).collect()]
    want = expected(raw["eval_questions"].collect())
    assert want and len(got) == len(want) and set(got) == want


def test_made_up_questions(spark):
    rows = [("a", "Movies of 1999?", "x"), ("b", "movies OF 1999", "x"), ("c", "of movies, 2001", "x"), ("d", "Movies", None), ("e", " ", "x"), ("f", "movies by genre", "x"), ("g", "7", "x")]
    df = spark.createDataFrame(rows, "id string, natural_language string, sql_expected string")
    got = {tuple(r) for r in select_prompt_examples(spark, RawTables(spark, None, {"eval_questions": df})).collect()}
    assert got == expected(df.collect()) and ("c", 1, "a", 1.0) in got and ("a", 1, "c", 1.0) in got
