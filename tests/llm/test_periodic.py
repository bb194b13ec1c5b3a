"""Periodic runs against a direct search. All texts are made up for the tests."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from filmgrid.llm.periodic import periodic_runs
from filmgrid.llm.queries import run_digests


def direct(text):
    """Runs and collapsed text by trying every period at every place."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i + p >= max(6, 4 * p):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    runs = sorted((s, n, p) for (s, n), p in found.items())
    runs.sort(key=lambda r: (r[0], r[2]))
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def check(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    got = {r.id: r.r for r in rows.select("id", periodic_runs("text").alias("r")).collect()}
    for i, text in enumerate(texts):
        assert (got[i].n_words, [tuple(x) for x in got[i].runs], got[i].collapsed) == direct(text), text


def made(r, n):
    """A text of few words in which stretches repeat, nested and side by side."""
    words = []
    while len(words) < n:
        if words and r.random() < 0.4:
            part = words[-r.randint(1, min(len(words), r.choice([3, 12, 40, 90]))) :]
            words += (part * 12)[: int(len(part) * r.uniform(2, 9))]
        else:
            words += r.choices(["a", "b", "c", "é", "Dd", "dd"], k=r.randint(1, 12))
    return "".join(w + r.choice([" ", "\n", "  ", "\t\x0b"]) for w in words)


def test_runs_equal_a_direct_search(spark):
    r = random.Random(5)
    odd = [None, "", " \n\t", "one", "a a a a a a", "a a a a a", " a b a b a b a b ", "x y " * 7]
    check(spark, odd + [made(r, r.choice([5, 30, 200, 900])) for _ in range(300)])


def test_one_run_in_a_very_long_text(spark):
    r = random.Random(7)
    unit = [str(r.random()) for _ in range(9000)]
    text = " ".join(["start", *unit * 5, "end"])
    got = spark.createDataFrame([(text,), ("b",)], "text string").select(periodic_runs("text").alias("r")).first().r
    assert [tuple(x) for x in got.runs] == [(1, 45_000, 9000)]
    assert got.collapsed == " ".join(["start", *unit, "end"])


@given(st.lists(st.lists(st.sampled_from("ab"), max_size=70).map(" ".join), max_size=8))
@settings(max_examples=8, deadline=None)
def test_two_words_only(spark, texts):
    check(spark, texts + ["a"])


def test_digests(spark):
    rows = spark.createDataFrame([(1, "a b " * 3 + "c " * 8), (None, None)], "doc_id long, text string")
    one, none = run_digests(rows).collect()
    assert tuple(one)[1:6] == (1, 6, 8, 1, 8000) and tuple(none)[1:6] == (0, None, None, None, None)
    assert run_digests(rows.where("false")).count() == 0
