"""Repeated passages must go exactly where a plain scan in id order finds them. All texts are made up for the tests."""

import random

from ledgerline.llm.line_windows import remove_repeated_lines
from tests.llm.corpora import ODD_TEXTS, sentence


def plain_scan(rows, most=3, words=50):
    seen, out = {}, []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        if text is None:
            out.append((doc, None, 0))
            continue
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.strip(" \t\r\x0b\x0c")]
        cut = set()
        for size in range(1, most + 1):
            for k in range(len(full) - size + 1):
                window = tuple(lines[i].strip(" \t\r\x0b\x0c") for i in full[k : k + size])
                if size < most and len(" ".join(window).split()) <= words:
                    continue
                if seen.setdefault(window, (doc, k)) != (doc, k):
                    cut |= set(range(full[k], full[k + size - 1] + 1))
        out.append((doc, "\n".join(line for i, line in enumerate(lines) if i not in cut), len(cut)))
    return out


def test_equals_plain_scan(spark):
    rng = random.Random(3)
    lines = [f"line {i} of the test" for i in range(25)] + ["", "  ", " padded \t"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 30)))) for i in rng.sample(range(900), 60)]
    passage = "first made-up line\nsecond made-up line\n\nthird made-up line"
    rows += [(1000 + i, f"own text {i}\n{passage}\nmore {i}") for i in range(30)]
    rows += [(2000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame([(t, i, "k") for i, t in rows], "text string, doc_id long, key string")
    got = remove_repeated_lines(docs)
    assert got.columns == ["text", "doc_id", "key", "removed_lines"]
    assert sorted((r.doc_id, r.text, r.removed_lines) for r in got.collect()) == sorted(plain_scan(rows))


def test_passages_on_one_or_two_long_lines(spark):
    rng = random.Random(5)
    lines = [sentence(rng, n) for n in (51, 50, 26, 25, 25, 3, 80, 1)] + ["", " \t"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 4)))) for i in range(80)]
    rows += [(100, f"{lines[0]}\nown line"), (101, f"other line\n  {lines[0]}"), (102, lines[1]), (103, lines[1])]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == sorted(plain_scan(rows))
    texts = {r.doc_id: r.text for r in got}
    assert texts[100] == "own line" and texts[101] == "other line" and texts[103] == lines[1]


def test_repeated_rows_are_one_document(spark):
    text = "a b\nc d\ne f\ng h"
    rows = [(1, text), (1, text), (None, text), (2, text), (2, None), (3, "")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (None, text, 0), (1, "", 4), (1, "", 4), (2, "", 4), (2, None, 0), (3, "", 0)]))


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
