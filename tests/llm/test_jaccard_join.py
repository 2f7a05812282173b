"""Groups must equal those of a brute-force comparison of all pairs."""

import re

import pytest

from ledgerline.llm.jaccard_join import jaccard_groups, shared_members
from tests.llm.corpora import near_copies

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize("seed,words,percent", [(1, 3, 90), (2, 5, 80), (3, 1, 50)])
def test_groups_equal_brute_force(spark, seed, words, percent):
    rows = near_copies(seed)
    docs = spark.createDataFrame([(t, i, 7) for i, t in rows], "text string, doc_id long, set_id int")
    got = jaccard_groups(docs, words, percent).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, words, percent)


def test_repeated_rows_and_null_ids(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, None), (9, "other words are here")]
    got = jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(
        ["(None, 2, 5)", "(5, 2, 5)", "(5, 2, 5)", "(None, 0, None)", "(9, 2, 9)"])


def test_empty_table(spark):
    assert jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shared_members_are_found_with_one_shuffle(spark):
    rows = [(1, 10), (2, 10), (2, 20), (3, 30), (3, 10), (4, 30)]
    shared = shared_members(spark.createDataFrame(rows, "set_id long, token long"))
    assert shared._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(map(tuple, shared.select("set_id", "token", "df").collect())) == [(1, 10, 3), (2, 10, 3), (3, 10, 3), (3, 30, 2), (4, 30, 2)]
