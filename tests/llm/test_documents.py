"""Operators on documents, against brute force on small made-up rows."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinder.llm import language_model
from cinder.llm.language_model import LanguageModel, score_texts
from cinder.llm.languages import identify_languages, train_filters
from cinder.llm.mixing import mix_copies, mixed_documents
from cinder.llm.ngram_join import near_duplicate_components
from cinder.llm.packing import WordTokenizer, best_two_fit, packed_digests
from cinder.llm.quality import fit_rules, score_quality, text_statistics
from cinder.llm.secrets import document_secrets, labelled_strings, redact_secrets, secret_spans, train_ratios

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, set_id string, n long"


def rows(spark, texts, langs=None, sources=None):
    """Documents with two more columns whose names the operators use inside."""
    langs, sources = langs or ["en"] * len(texts), sources or ["web"] * len(texts)
    data = [(i, t, l, s, None if t is None else len(t), "x", i) for i, (t, l, s) in enumerate(zip(texts, langs, sources))]
    return spark.createDataFrame(data, SCHEMA)


def made_up_texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(30, 150))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 8)):  # near copies, some of them too far off
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return [*texts, None, "", " \t ", "one two", "ONE  two", "a b c d e", "a b c d e", "word " * 3000]


def brute_force_components(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[i] = label[j] = min(label[i], label[j])
    return {(i, len(s), label[i]) for i, s in enumerate(sets)}


def test_near_duplicates_match_brute_force(spark):
    texts = made_up_texts()
    found = near_duplicate_components(rows(spark, texts))
    assert {tuple(r) for r in found.collect()} == brute_force_components(texts)


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicate_components(rows(spark, [])).count() == 0


def test_mix_meets_targets_and_limits(spark):
    texts, sources = ["a b c d"] * 600 + [None, ""], ["big"] * 400 + ["small"] * 100 + [None] * 100 + ["big", None]
    mix = mix_copies(rows(spark, texts, sources=sources)).withColumn("taken", F.col("size") * F.col("copies"))
    by = {r["source_size"]: r for r in mix.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
          if r["source_size"] == 1600}
    assert mix.count() == 602 and mix.where("taken > 2 * size").isEmpty()
    assert abs(by[1600]["taken"] / by[1600]["target"] - 1) < 0.1
    assert mixed_documents(rows(spark, texts, sources=sources)).columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")


def test_two_fit_places_every_length_once():
    lengths = np.random.default_rng(0).integers(1, 61, 3000)
    sequence, offset = best_two_fit(lengths, 100)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 100 and filled.sum() == lengths.sum()
    for s in range(20):
        at = np.sort(offset[sequence == s])
        assert (at == np.concatenate(([0], np.cumsum(lengths[sequence == s][np.argsort(offset[sequence == s])])[:-1]))).all()
    assert len(filled) == math.ceil(lengths.sum() / 100)  # no packing has fewer


def test_word_tokenizer_equals_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        encode = WordTokenizer(file.read())
    texts = ["It's 'stuff, a!'s x—!! 3'ds", "<|endoftext|> hi <|ENDOFTEXT|>", None, "", "é ́x ΟΣ a\x85b\x1cc", "a" * 5000]
    whole = [encode.model.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in encode(pa.array(texts))] == whole


def test_tokenizing_many_texts_needs_little_memory():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        encode = WordTokenizer(file.read())
    texts = pa.array(["some words and more " * 1000] * 300)  # 6 MB
    tracemalloc.start()
    sizes = {len(ids) for ids in encode(texts)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sizes) == 1 and peak < 60e6


def test_packing_keeps_all_tokens(spark):
    places = packed_digests(rows(spark, ["a b c", None, "hello " * 9000])).toPandas()
    assert places.groupby("doc_id")["length"].sum().to_dict() == {0: 4, 1: 1, 2: 9001}
    assert places.groupby("sequence_id")["length"].sum().max() <= 4096


def test_secrets_match_plain_patterns(spark):
    # Made-up credentials.
    key, token = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [f'Token = "{token}" and {key}', "é password: abc12", "PASSWD=abcdef.", None, "", f"{token}{token} {key}X"]
    found = secret_spans(rows(spark, texts), [0.0] * 16384).collect()
    spans = [[(s["kind"], s["value"], s["start"]) for s in r["known_secrets"]] for r in found]
    assert spans[0] == [(0, f'Token = "{token}', 0), (2, token, 9), (1, key, 47)]
    assert spans[1] == [] and spans[2] == [(0, "PASSWD=abcdef.", 0)] and spans[3] == spans[4] == []
    assert [k for k, _, _ in spans[5]] == [2, 1]
    assert redact_secrets(rows(spark, texts)).first()["text"] == "[SECRET]\" and [SECRET]"


def test_secrets_are_counted_by_kind(spark, tmp_path):
    # Made-up credentials.
    key, token = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [f"token={token} {token} {token}", f"{key} {key} password: abcdefg", "nothing", None]
    rows(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r["n_assign"], r["n_access"], r["n_hex"]) for r in found] == [(1, 0, 3), (1, 2, 0), (0, 0, 0), (0, 0, 0)]


def test_markov_models_find_random_strings(spark):
    rng = random.Random(1)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    make = lambda: "".join(rng.choice(alphabet) for _ in range(32))  # made-up keys
    parts = ["get", "set", "user", "name", "order", "total", "index", "value", "table", "count"]
    name = lambda: "_".join(rng.choice(parts) for _ in range(6))
    samples = [(make(), True) for _ in range(400)] + [(name(), False) for _ in range(400)]
    ratios = train_ratios(spark.createDataFrame(samples, "value string, random boolean"))
    found = secret_spans(rows(spark, [make() for _ in range(50)] + [name() for _ in range(50)]), ratios).collect()
    assert sum(len(r["random_strings"]) for r in found[:50]) >= 48 and not any(r["random_strings"] for r in found[50:])
    assert labelled_strings(rows(spark, [None, ""])).count() == 0


def test_quality_rules_learn_and_score_odd_texts(spark):
    good, bad = "plain words in a row with few marks.", "LOUD!! WORDS!! ALL!! OVER!! HERE!!"
    texts = [f"{good} {i}" for i in range(60)] + [f"{bad} {i}" for i in range(60)]
    labelled = text_statistics(rows(spark, texts).select((F.col("doc_id") < 60).cast("double").alias("label"), "text"))
    scores = score_quality(rows(spark, [good, bad, None, ""]), fit_rules(labelled)).orderBy("doc_id").collect()
    assert scores[0]["predicted"] == 1 and scores[1]["predicted"] == 0
    assert all(0 <= r["score"] <= 1 for r in scores) and scores[2]["score"] == scores[3]["score"]
    assert score_quality(rows(spark, ["x"]), fit_rules(labelled.limit(0))).first()["score"] == 0.5


def test_languages(spark):
    texts, langs = ["the cat and the dog"] * 9 + ["der hund und die katze"] * 9 + [None, "x"], ["en"] * 9 + ["de"] * 9 + ["en", None]
    filters = train_filters(rows(spark, texts, langs))
    asked = rows(spark, ["the dog", "die katze und der", None, "12 !", "—"])
    assert [r["lang_pred"] for r in identify_languages(asked, filters).orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]
    assert identify_languages(asked, train_filters(rows(spark, []))).where("lang_pred <> 'und' OR score <> 0").isEmpty()


def test_language_model_counts_and_gains(spark):
    texts = [f"the cat sat on the mat x{i}" for i in range(80)] + [None, ""]
    count = Counter(w for t in texts for w in (t or "").split()) + Counter({"": len(texts)})
    total = sum(count.values())
    asked = ["The cat sat on the mat x1", "new words", None, "the cat sat on the mat x1"]
    found = score_texts(rows(spark, asked), LanguageModel(rows(spark, texts))).orderBy("doc_id").collect()
    for text, row in zip(asked, found):
        tokens = [*(text or "").lower().split(), ""]
        base = sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in tokens)
        assert row["base_score"] == pytest.approx(base) and row["n_known"] == sum(count[t] > 0 for t in tokens)
    assert found[0]["score"] > found[0]["base_score"] and found[0]["score"] == pytest.approx(found[3]["score"])
    assert all(r["train_tokens"] == total for r in found)
    assert score_texts(rows(spark, ["a"]), LanguageModel(rows(spark, []))).count() == 1


def test_rare_ngrams_count_in_any_partitioning(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(0, 12))) for _ in range(60)]  # made up
    grams = [[tuple(w[max(0, i - k): i + 1]) for i in range(len(w)) for k in range(min(i, 2) + 1)] for w in ([*t.split(), ""] for t in texts)]
    count, total = Counter(g for text in grams for g in text), sum(len(t.split()) + 1 for t in texts)
    different = sum(len(g) == 1 for g in count)

    def probability(gram):
        if len(gram) == 1:
            return (count[gram] + 1) / (total + different + 1)
        return (count[gram] + 4 * probability(gram[1:])) / (count[gram[:-1]] + 4)

    asked = [*texts, "a new b c", "a b c d e f"]
    expected = [sum(math.log10(probability(tuple(w[max(0, i - 2): i + 1]))) for i in range(len(w))) for w in ([*t.split(), ""] for t in asked)]
    for partitions, size in ((1, 1 << 20), (9, 300)):
        monkeypatch.setattr(language_model, "BLOCK_BYTES", size)
        monkeypatch.setattr(language_model, "SPLIT_BYTES", size)
        model = LanguageModel(rows(spark, texts).repartition(partitions))
        found = score_texts(rows(spark, asked).repartition(partitions), model).orderBy("doc_id").collect()
        assert [r["score"] for r in found] == pytest.approx(expected, abs=0.02)
