"""The conversation trie and spelling variants against brute force on made-up rows."""

import hashlib
import random

import pytest

from cinder.llm.conversation_trie import trie_digests
from cinder.llm.spelling import count_words, spelling_variants


@pytest.fixture(params=["true", "false"])
def joined_partitions(spark, request):
    """Small tables in one partition, or spread over several."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield
    spark.conf.set(key, before)


def made_up_conversations():
    rng = random.Random(4)
    found = [(i, [(rng.choice(["user", "tool"]), rng.choice(["a", "bb", "é"])) for _ in range(rng.randint(0, 6))])
             for i in range(300)]
    found += [(i, [("user", "same"), ("assistant", None)]) for i in range(300, 420)]  # one large group of copies
    return found + [(500, None), (501, [("user", "x")] * 200), (502, [("us", "er")]), (503, [("user", "")]), (7, [("user", "a")])]


def brute_force_trie(conversations):
    members = {}
    for conv, turns in conversations:
        turns = tuple((role, text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv, len(turns) == depth))
    children, leaves, saved = ({k: 0 for k in members} for _ in range(3))
    for key in sorted(members, key=len, reverse=True):
        leaves[key] = leaves[key] or 1
        saved[key] += (len(members[key]) - 1) * len(key[-1][1].encode()) if key else 0
        if key:
            children[key[:-1]] += 1
            leaves[key[:-1]] += leaves[key]
            saved[key[:-1]] += saved[key]
    first = {k: min(c for c, _ in v) for k, v in members.items()}
    ends = {k: ",".join(map(str, sorted(c for c, end in v if end))) for k, v in members.items()}
    return sorted((first[k], len(k), first[k[:-1]] if k else None, len(v), children[k], leaves[k], saved[k],
                   hashlib.sha256(ends[k].encode()).hexdigest()) for k, v in members.items())


def test_trie_matches_brute_force(spark, joined_partitions):
    conversations = made_up_conversations()
    schema = "conv_id long, turns array<struct<role:string,text:string>>, prefix string, depth int"
    rows = [(conv, turns, "x", 1) for conv, turns in conversations] + [(None, [("user", "lost")], None, None)]
    found = trie_digests(spark.createDataFrame(rows, schema).repartition(5))
    assert sorted(tuple(r) for r in found.collect()) == brute_force_trie(conversations)


def test_trie_of_no_conversations(spark):
    rows = spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")
    assert trie_digests(rows).count() == 0


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_match_brute_force(spark, joined_partitions):
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): rng.choice([1, 2, 5, 12, 60, 300]) for _ in range(400)}
    found = {r["word"]: r for r in spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    forms = {}
    for word, n in words.items():
        partners = sorted((-words[o], o) for o in words if near(word, o))
        forms[word] = partners[0][1] if partners and -partners[0][0] >= 5 * n else None
        assert found[word]["n_near"] == len(partners) and found[word]["form"] == forms[word]
        assert found[word]["form_n"] == (words[forms[word]] if forms[word] else None)
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word]["root"] == root
    assert len(found) == len(words)


def test_words_are_counted(spark):
    texts = ["Abcdef abcdef-ABCDEF, ÉCOLES écoles", None, "", "abcdef_abcdef short", "x" * 50_000]
    counted = count_words(spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string"))
    assert {tuple(r) for r in counted.collect()} == {("abcdef", 5)}
    assert spelling_variants(counted.limit(0)).count() == 0
