"""Orders of filters against removing documents one filter at a time. All documents are made up for the tests."""

import random
import re
from itertools import permutations

from ledgerline.llm import queries
from ledgerline.llm.filter_orders import FailureDiagram, audit_orders, order_swaps
from tests.llm.corpora import ODD_TEXTS, sentence


def test_swaps_meet_every_order_once():
    for size in range(1, 6):
        order, seen = list(range(size)), []
        for at in [None, *order_swaps(size)]:
            if at is not None:
                order[at : at + 2] = order[at + 1], order[at]
            seen.append(tuple(order))
        assert sorted(seen) == sorted(permutations(range(size)))


def test_equal_subtrees_are_shared():
    diagram = FailureDiagram("abc", {mask: (1,) for mask in range(8)})
    assert [len(level) for level in diagram.levels] == [1, 1, 1]
    diagram.swap(1)
    assert diagram.order == ["a", "c", "b"] and list(diagram.steps()) == [("a", (4,), (4,)), ("c", (2,), (2,)), ("b", (1,), (1,))]


def plain_failures(docs):
    """Letters of the filters that each (doc_id, text) fails."""
    found = []
    for i, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": any(j < i and (t or "") == text for j, t in docs)}
        found.append({k for k, v in tests.items() if v})
    return found


def plain_audit(parts, failures, good, toxic):
    rows = {}
    for part in set(parts):
        own = [(f, g, t) for p, f, g, t in zip(parts, failures, good, toxic) if p == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                failing = sum(name in f for f, _, _ in own)
                removed_by[name] += len(gone)
                rows[part, order, step] = [len(left), len(gone), failing - len(gone), sum(f == {name} for f, _, _ in own), sum(g for _, g, _ in gone), sum(t for _, _, t in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return rows


def test_all_orders_equal_filtering_one_by_one(spark, tmp_path):
    rng = random.Random(31)
    texts = ODD_TEXTS + ODD_TEXTS[:5]
    for _ in range(60):
        words = sentence(rng, rng.choice([150, 210, 300])).split()
        text = " ".join(words if rng.random() < 0.6 else words[:40] * (len(words) // 40))
        text = text.upper() if rng.random() < 0.2 else text
        texts += [text + rng.choice(["", "", " #", "|"])] * rng.choice([1, 1, 3])
    ids = rng.sample(range(10_000), len(texts))
    langs = [rng.choice(["en", "de", None, ""]) for _ in texts]
    marks = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in ids if rng.random() < 0.5}
    spark.createDataFrame([(i, t, x, "s") for i, t, x in zip(ids, texts, langs)], "doc_id long, text string, lang string, good string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    want = plain_audit([x or "" for x in langs], plain_failures(list(zip(ids, texts))), [marks.get(i, (0, 0))[0] == 1 for i in ids], [marks.get(i, (0, 0))[1] == 1 for i in ids])
    got = queries.filter_interactions(spark, str(tmp_path))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == want and len(want) == 3 * 120 * 5


def test_no_documents_and_null_flags(spark):
    docs = spark.createDataFrame([("x", None, True), ("x", None, True), (None, True, None)], "part string, a boolean, b boolean")
    assert audit_orders(docs.limit(0), "ab").count() == 0
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_orders(docs, "ab").collect()}
    assert got["x", "ab", 1] == (2, 0, 0, 0, 0) and got["x", "ab", 2] == (0, 2, 0, 2, 4) and got["", "ba", 2] == (0, 1, 0, 1, 2)
