"""Corpus operators on small tables, against direct computations. All texts are made up for the tests."""

import os
import random
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from filmgrid.llm import fixity, language, quality, queries, vectors
from filmgrid.llm.bpe import Encoder, encode_texts, read_vocabulary
from filmgrid.llm.exact_dedup import entries, exact_copies, filter_of, merged, without_copies
from filmgrid.llm.language_model import score_texts
from filmgrid.llm.mixing import mixed, mixing_slots, schedule
from filmgrid.llm.near_dedup import near_copies, without_near_copies
from filmgrid.llm.training_order import sequences_from, slot_of, training_shards

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "ra", "sil", "to", "vek", "mu", "pa")]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


BASE = prose(1, 200)
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE + " end"), (4, prose(2, 200)), (5, None), (6, ""), (7, " \n"), (8, "kan"), (9, "kan"),
    (10, prose(3, 20_000)), (11, BASE.upper()), (None, "kan"), (12, BASE.replace(" ", "\n", 3)), (12, prose(5, 30)), (12, prose(5, 30)),
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "t")
    rows = [(i, t, f"s{n % 3}" if n % 5 else None, "other", 7) for n, (i, t) in enumerate(TEXTS)]
    # Columns that share names with results must do no harm.
    spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, row int").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


@given(st.lists(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40), max_size=60), min_size=1, max_size=5))
@settings(max_examples=60, deadline=None)
def test_filters_merge_without_loss(parts):
    packed = [filter_of(*np.unique(np.array(p, np.uint64), return_counts=True)) for p in parts]
    want = np.unique(np.array([x for p in parts for x in p], np.uint64), return_counts=True)
    assert all(np.array_equal(a, b) for a, b in zip(merged(packed), want, strict=True))
    assert entries(packed[0])[1].sum() == len(parts[0])


def test_exact_copies(docs, none):
    rows = exact_copies(docs).collect()
    by_text = {}
    for i, t in TEXTS:
        by_text.setdefault(t or "", []).append(i)
    got = sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"]) for r in rows)
    assert got == sorted((i or 0, max(x or 0 for x in ids), len(ids)) for ids in by_text.values() for i in ids)
    assert sum(r["kept"] for r in rows) == len(by_text)
    left = without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(by_text)
    assert exact_copies(none).count() == 0


def test_near_copies(docs, none):
    rows = near_copies(docs).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["group_id"], r["group_size"]), []).append(r["doc_id"])
    assert sorted(x for x in groups[1, 5]) == [1, 2, 3, 11, 12]
    assert groups[8, 3].count(None) == 1 and groups[12, 2] == [12, 12]
    assert all((i, 1) in groups for i in (4, 5, 6, 7, 10))
    assert without_near_copies(docs).count() == sum(r["kept"] for r in rows) == 8
    assert near_copies(none).count() == 0


def test_copies_that_only_share_their_source_are_one_group(spark, tmp_path):
    r, words = random.Random(4), prose(9, 400).split()
    rows = [(0, " ".join(words))]
    for i in range(1, 40):  # each changes other words, so two copies are less alike than either and the source
        own = list(words)
        for k in r.sample(range(0, 400, 10), 7):
            own[k] = f"x{i}"
        rows.append((i, " ".join(own)))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    assert {x["group_id"] for x in near_copies(spark.read.parquet(str(tmp_path / "t"))).collect()} == {0}


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encoding_is_that_of_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer

    known, own, r = Tokenizer.from_str(vocabulary), Encoder(vocabulary), random.Random(2)
    texts = ["", " a  b\n", "İstanbul ΣΑΣ ß é ﬁ", "<|endoftext|>x<|startoftext|>", "don't WE'LL 12345 ½", "\x1ca\x00", "a" * 900, "🙂👨‍👩‍👧 각 漢字"]
    texts += ["".join(r.choice("etaoinshrdlu'. É") for _ in range(r.randrange(60))) for _ in range(800)]
    for text, got in zip(texts, own.encode(texts), strict=True):
        want = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(got, "<u4").tolist() == want, text
        assert own.decode(got) == known.decode(want, skip_special_tokens=False)


def test_encoded_table(docs, none, vocabulary):
    rows = encode_texts(docs, vocabulary, decoded_col="kept").collect()
    assert len(rows) == len(TEXTS) and {r["row"] for r in rows} == {7}
    assert {(bytes(r["token_ids"]), r["kept"]) for r in rows if r["doc_id"] in (5, 6, 7)} == {(b"", "")}
    assert encode_texts(none, vocabulary).count() == 0


def side_by_side(blocks, weights, time):
    """What has been read of each source by ``time`` if all are read at once, in proportion to their weights."""
    read, left = dict.fromkeys(blocks, Fraction(0)), Fraction(time)
    while left and (active := [s for s in blocks if read[s] < blocks[s]]):
        speed = {s: Fraction(weights[s]) / sum(Fraction(weights[a]) for a in active) for s in active}
        step = min(left, *((blocks[s] - read[s]) / speed[s] for s in active))
        for s in active:
            read[s] += speed[s] * step
        left -= step
    return read


def check_mixture(blocks, weights, every=1):
    slots = schedule(blocks, weights)
    order = sorted((x, s) for s, own in slots.items() for x in own)
    assert [x for x, _ in order] == list(range(sum(blocks.values())))
    assert {s: len(own) for s, own in slots.items()} == blocks and all(own == sorted(own) for own in slots.values())
    done = dict.fromkeys(blocks, 0)
    for slot, s in order:
        done[s] += 1
        if slot % every == 0:
            target = side_by_side(blocks, weights, slot + 1)
            assert all(abs(done[s] - target[s]) < 1 for s in blocks)


@given(st.lists(st.tuples(st.integers(0, 40), st.floats(1e-6, 1e6)), min_size=1, max_size=7))
@settings(max_examples=80, deadline=None)
def test_sources_stay_within_a_block_of_their_target(sources):
    check_mixture({f"s{i}": n for i, (n, _) in enumerate(sources)}, {f"s{i}": w for i, (_, w) in enumerate(sources)})


def test_uneven_weights_over_many_slots():
    check_mixture({"a": 8000, "b": 15_000, "c": 30_000}, {"a": 1, "b": 2, "c": 4}, every=97)
    check_mixture({"a": 30_000, "b": 50}, {"a": 1, "b": 0.0001}, every=97)


def test_mixed_table(docs, none):
    rows = mixing_slots(docs, block_chars=500).collect()
    assert len(rows) == len(TEXTS) and len({r["slot"] for r in rows}) == len({(r["source"], r["block"]) for r in rows})
    out = mixed(docs)
    assert out.columns == docs.columns and out.exceptAll(docs).count() == 0 and out.count() == len(TEXTS)
    assert mixing_slots(none).count() == 0


def test_scores_of_the_language_model(docs, none):
    rows = score_texts(docs, "doc_id <> 3").collect()
    assert len(rows) == len(TEXTS)
    train = [w for i, t in TEXTS if i not in (3, None) for w in [*(t or "").lower().split(), None]]
    for r in rows:
        assert r["train_tokens"] == len(train) and r["score"] <= 0
        if r["doc_id"] == 3:
            words = [*(BASE + " end").lower().split(), None]
            want = sum(np.log10((train.count(w) + 1) / (len(train) + len(set(train)) + 1)) for w in words)
            assert r["n_tokens"] == len(words) and r["n_known"] == len(words) - 1 and abs(r["base_score"] - want) < 1e-6
    assert score_texts(none, "true").count() == 0
    assert all(r["n_known"] == 0 for r in score_texts(docs, "false").collect())


def test_quality_and_language_on_held_out_texts(spark):
    r = random.Random(6)
    good = lambda: prose(r.random(), r.randrange(5, 200))
    poor = lambda: " ".join(w + "$$$" for w in good().split())
    other = lambda: " ".join(w.replace("a", "ö") + "ung" for w in good().split())
    rows = [(i, poor() if i % 4 == 0 else good(), other()) for i in range(400)]
    df = spark.createDataFrame([*rows, (400, None, None), (401, "", "12 !")], "id long, text string, german string")
    model = quality.train_quality(df, df.where("id < 200").select("id", F.when(F.col("id") % 4 == 0, 0).otherwise(1).alias("label")))
    got = df.select("id", model.score(F.col("text")).alias("s")).collect()
    assert all((x["s"] >= 0.5) == (x["id"] % 4 > 0) for x in got if x["id"] < 400) and all(0 <= x["s"] <= 1 for x in got)
    both = df.select(F.col("id") * 2, "text", F.lit("es")).union(df.select(F.col("id") * 2 + 1, "german", F.lit("de"))).toDF("id", "text", "label")
    found = language.train_language(both, both.where("id < 300").select("id", "label"))
    got = both.select("id", "label", found.predict(F.col("text")).alias("p")).collect()
    assert all(x["p"]["lang"] == ("und" if x["id"] >= 800 else x["label"]) for x in got)


@pytest.mark.parametrize("block", [vectors.BLOCK, 900])
def test_near_vectors_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)  # the smaller one splits every shard
    r = np.random.default_rng(8)
    x = r.normal(size=(2500, 24))
    x[500:900] = x[r.integers(0, 20, 400)] + r.normal(size=(400, 24)) * 0.12
    x[900:950] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3000, None), (3001, [0.0] * 24), (3002, [float("nan")] * 24), (3003, [1.0]), (3004, [])]
    got = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(x))])
    assert (found <= true).all() and found.sum() >= 0.98 * true.sum() and got[949]["component_id"] == 3
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(3000, 3005))


def test_ties_lead_to_what_is_in_range():
    r = np.random.default_rng(9)
    x = r.normal(size=(1200, 16))
    x[600:] = x[r.integers(0, 60, 600)] + r.normal(size=(600, 16)) * 0.15
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ties, crowded = vectors.pruned_ties(x, 0.9)
    assert not crowded.any() and max(map(len, ties)) <= vectors.TIES and sum(map(len, ties)) < 0.5 * len(x) * vectors.CANDIDATES
    one, other = np.repeat(np.arange(len(x)), [*map(len, ties)]), np.concatenate(ties)
    found = set(zip(*map(np.ndarray.tolist, vectors.walked(x, np.arange(len(x)), one, other, 0.9)), strict=True))
    true = {(a, b) for a, b in np.argwhere(x @ x.T >= 0.9).tolist() if a != b}
    assert found <= true and len(found) >= 0.99 * len(true) > 0
    assert vectors.pruned_ties(np.tile(x[:1], (60, 1)), 0.9)[1].all()


def test_links_between_dense_groups(spark, monkeypatch):
    r = np.random.default_rng(4)
    a, b = np.eye(32)[0], np.eye(32)[0] * 0.93 + np.eye(32)[1] * (1 - 0.93**2) ** 0.5
    x = np.concatenate([a + r.normal(size=(150, 32)) * 0.002, b + r.normal(size=(150, 32)) * 0.002, r.normal(size=(300, 32))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    assert true[:300].min() == 299
    assert {r["vec_id"]: r["n_links"] for r in vectors.near_vectors(table).collect()} == dict(enumerate(true.tolist()))
    # Many small shards without overlap cut the groups apart.
    monkeypatch.setattr(vectors, "A_SHARD", 10)
    monkeypatch.setattr(vectors, "OVERLAPS", (1,))
    with pytest.raises(RuntimeError, match="of the links"):
        vectors.near_vectors(table)


def test_results_meet_vectors_by_shuffle(spark, capsys):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = vectors.near_vectors(table)
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found.collect()) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)]
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_slots_are_a_permutation():
    for n in (1, 2, 5, 1000, 4097):
        assert sorted(slot_of(np.arange(n), n, 3).tolist()) == list(range(n))


def test_training_shards_round_trip(docs, none, tmp_path):
    tokens = docs.select("doc_id", F.encode("text", "UTF-8").alias("tokens"))
    training_shards(tokens, "doc_id", "tokens", length=64, file_bytes=6400).write.parquet(f"{tmp_path}/shards")
    files = sorted(x for x in os.listdir(f"{tmp_path}/shards") if x.endswith(".parquet"))
    assert len(files) > 10
    slots = [pq.read_table(f"{tmp_path}/shards/{f}")["slot"].to_pylist() for f in files]
    assert sum(slots, []) == list(range(sum(map(len, slots)))) and {len(x) for x in slots[:-1]} == {100}
    shards = docs.sparkSession.read.parquet(f"{tmp_path}/shards")
    assert shards.where("octet_length(tokens) <> 64").isEmpty()
    back = {}
    for r in sequences_from(shards, 0).collect():
        back.setdefault(r["doc_id"], []).append(bytes(r["tokens"]))
    text = dict(TEXTS)[10].encode()
    assert sorted(back[10]) == sorted(text[k : k + 64] for k in range(0, len(text), 64))
    assert sequences_from(shards, 150).agg(F.min("slot")).first()[0] == 150
    assert training_shards(tokens.where("false"), "doc_id", "tokens").count() == 0


def test_audit_of_a_null_file(spark):
    one, other = (spark.createDataFrame([(None, 0, b"a"), (None, 9, x), ("f", 0, b"c")], "file string, offset long, record binary") for x in (b"b", b"x"))
    assert [tuple(r) for r in fixity.audit(one, other).collect()] == [(None, 9, "changed")]


def test_near_copies_with_a_repeated_line(spark):
    lines = [prose(900 + n, 40) for n in range(60)]
    rows = [(n, t) for n, t in enumerate(lines)] + [(100 + n, " ".join([t] + t.split()[-12:] * 100)) for n, t in enumerate(lines)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == {i: i % 100 for i, _ in rows}


def test_encoding_keeps_the_order_of_the_mixture(spark, tmp_path):
    docs = spark.createDataFrame([(n, prose(n, 5 + n * n)) for n in range(60)], "doc_id long, text string")
    docs.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.parquet(str(tmp_path / "mixed"))  # later files are larger
    corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "mixed")), "").write.parquet(str(tmp_path / "coded"))
    assert {r["doc_id"]: r["position"] for r in spark.read.parquet(str(tmp_path / "coded")).collect()} == {n: n for n in range(60)}


def test_training_sequences_hold_token_ids(spark, tmp_path, vocabulary):
    texts = {1: "What!", 2: "!" * 3, 3: prose(6, 3000)}  # '!' is token 0, as the filling
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    back = {}
    for r in sequences_from(queries.training_sequences(spark, str(tmp_path)), 0).collect():
        back.setdefault(r["doc_id"], []).append(bytes(r["tokens"]))
    coded = dict(zip(texts, Encoder(vocabulary).encode([*texts.values()]), strict=True))
    assert {i: sorted(x) for i, x in back.items()} == {i: sorted(x[k : k + 4096] for k in range(0, len(x), 4096)) for i, x in coded.items()}


def test_rows_that_come_in_another_order_each_time(spark):
    texts = [prose(n // 2, 20 + n // 2) for n in range(120)]  # each text twice
    base = spark.createDataFrame([(n, t, f"s{n % 2}") for n, t in enumerate(texts)], "doc_id long, text string, source string").repartition(4).localCheckpoint()
    anew = F.udf(lambda _: random.SystemRandom().random(), "double").asNondeterministic()
    moving = base.withColumn("by", anew("doc_id")).repartition(5, "by").sortWithinPartitions("by").drop("by")
    for once in (without_copies(moving), without_near_copies(moving)):
        assert sorted(r["text"] for r in once.collect()) == sorted(set(texts))
    assert sorted(r["doc_id"] for r in mixed(moving).collect()) == list(range(120))
    scores = score_texts(moving, "true").collect()
    assert {r["doc_id"]: r["n_tokens"] for r in scores} == {n: len(t.split()) + 1 for n, t in enumerate(texts)}
    shards = training_shards(moving.select("doc_id", F.encode("text", "UTF-8").alias("tokens")), "doc_id", "tokens", length=64)
    slots = [r["slot"] for r in sequences_from(shards, 0).collect()]
    assert sorted(slots) == list(range(sum(-(-len(t) // 64) for t in texts)))


def test_audit_names_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"http://e.example/{i}", "<p>" + prose(i, 50)) for i in range(900)] + [(900, None, None)], "page_id long, url string, html string")
    records = fixity.warc_records(pages, F.expr("page_id div 300"))
    damaged = records.where("page_id <> 5").withColumn("record", F.when(F.col("page_id").isin(7, 650), F.lit(b"x")).otherwise(F.col("record")))
    found = fixity.audit(records, damaged).join(records, ["file", "offset"]).select("page_id", "state").collect()
    assert sorted(map(tuple, found)) == [(5, "missing"), (7, "changed"), (650, "changed")]
    assert fixity.audit(records, records).count() == 0 and fixity.audit(damaged, records).where("state = 'extra'").count() == 1


def test_no_language_to_learn_from(spark, docs, none):
    for rows in (docs, none):
        model = language.train_language(rows.select(F.col("doc_id").alias("id"), "text"), rows.select(F.col("doc_id").alias("id"), F.lit(None).cast("string").alias("label")))
        assert {r[0].lang for r in rows.select(model.predict(F.col("text")).alias("found")).collect()} <= {"und"}
