"""What each order of a set of filters removes: an audit of how filters overlap.

A document's failures form a mask, one bit for each filter. Per part of the corpus only the number of documents with each
mask matters, so the corpus is read once whatever the number of orders. These counts become a decision diagram: each level
asks one filter, and each node knows how many documents lie below it. The path on which every filter is passed gives the
steps of the diagram's order. Exchanging two neighbouring levels gives the diagram of the next order and changes nothing
else, so all orders follow from one diagram by one exchange each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Counts = tuple[int, ...]


class FailureDiagram:
    """Documents by the filters they fail, asked in one order; counts are tuples that add up item by item.

    `levels` has for each level its nodes as (node of the level below if passed, if failed), `counts` what lies below each
    node. Nodes with equal subtrees are one node.
    """

    def __init__(self, filters: Sequence[str], masks: dict[int, Counts]):
        """Bit k of a mask stands for failing filters[k]."""
        self.order, size = list(filters), len(filters)
        none = (0,) * len(next(iter(masks.values()), ()))
        # The first filter is asked first, so its answer is the highest bit of a leaf's place.
        places = [sum((place >> (size - 1 - k) & 1) << k for k in range(size)) for place in range(1 << size)]
        leaves: dict[Counts, int] = {}
        row = [leaves.setdefault(masks.get(mask, none), len(leaves)) for mask in places]
        self.levels: list[list[tuple[int, int]]] = []
        self.counts = [list(leaves)]
        while len(row) > 1:
            nodes: dict[tuple[int, int], int] = {}
            row = [nodes.setdefault((row[i], row[i + 1]), len(nodes)) for i in range(0, len(row), 2)]
            self.levels.insert(0, list(nodes))
            self.counts.insert(0, self._sums(list(nodes), self.counts[0]))

    @staticmethod
    def _sums(nodes: list[tuple[int, int]], below: list[Counts]) -> list[Counts]:
        return [tuple(map(sum, zip(below[passed], below[failed]))) for passed, failed in nodes]

    def swap(self, level: int) -> None:
        """Exchange a level with the one below it. Nodes of all other levels stay as they are."""
        lower, nodes = self.levels[level + 1], {}
        self.levels[level] = [
            tuple(nodes.setdefault((lower[passed][answer], lower[failed][answer]), len(nodes)) for answer in (0, 1))
            for passed, failed in self.levels[level]]
        self.levels[level + 1] = list(nodes)
        self.counts[level + 1] = self._sums(self.levels[level + 1], self.counts[level + 2])
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, Counts, Counts]]:
        """(filter, kept, removed) along the path on which every filter is passed."""
        node = 0
        for level, name in enumerate(self.order):
            passed, failed = self.levels[level][node]
            yield name, self.counts[level + 1][passed], self.counts[level + 1][failed]
            node = passed


def order_swaps(size: int) -> list[int]:
    """Places to exchange with their right neighbours, one after another, to meet every order of `size` items once."""
    if size < 2:
        return []
    swaps, leftwards = [], True
    for inner in [*order_swaps(size - 1), None]:  # the last item walks through each order of the others
        swaps += range(size - 2, -1, -1) if leftwards else range(size - 1)
        if inner is not None:
            swaps.append(inner + leftwards)
        leftwards = not leftwards
    return swaps


def audit_orders(docs: DataFrame, filters: Sequence[str], losses: Sequence[str] = (), part_col: str = "part") -> DataFrame:
    """One row for each part, order of the filters and step; `docs` has one row for each document.

    `filters` and `losses` name boolean columns: whether the document fails a filter, and whether losing it counts as a loss
    of that kind; null is false. Result: part, filter_order (the names joined), step (from 1), and as long: kept after the
    step, removed in it, redundant (failing its filter, but removed before), unique_fails (failing its filter only), one
    `<loss>_lost` for each loss, and shapley (what its filter removes, summed over all orders). A null part is an empty
    string. Repeated rows count each; no documents give no rows. The number of orders is the factorial of the number of
    filters, so keep it to about seven.
    """
    mask = F.lit(0)
    for k, name in enumerate(filters):
        mask = mask + F.when(F.col(name), 1 << k).otherwise(0)
    counted = docs.groupBy(F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("documents"), *[F.count_if(F.coalesce(F.col(x), F.lit(False))).alias(f"{x}_lost") for x in losses])
    lost = [f"{x}_lost" for x in losses]
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def orders(rows: pd.DataFrame) -> pd.DataFrame:
        masks = {int(r[0]): tuple(map(int, r[1:])) for r in rows[["mask", "documents", *lost]].itertuples(index=False)}
        failing = {f: sum(c[0] for m, c in masks.items() if m >> k & 1) for k, f in enumerate(filters)}
        alone = {f: masks.get(1 << k, (0,))[0] for k, f in enumerate(filters)}
        diagram, found, shares = FailureDiagram(filters, masks), [], dict.fromkeys(filters, 0)
        for swap in [None, *order_swaps(len(filters))]:
            if swap is not None:
                diagram.swap(swap)
            order = "".join(diagram.order)
            for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
                found.append((rows["part"].iloc[0], order, step, name, kept[0], removed[0], failing[name] - removed[0], alone[name], *removed[1:]))
                shares[name] += removed[0]
        return pd.DataFrame([(*r[:3], *r[4:], shares[r[3]]) for r in found], columns=columns)

    schema = ", ".join(f"{c} {'string' if c in columns[:2] else 'int' if c == 'step' else 'long'}" for c in columns)
    return counted.groupBy("part").applyInPandas(orders, schema)


_SPACE = " \t\n\x0b\x0c\r"


def text_faults(text: Column) -> dict[str, Column]:
    """Faults of a text by one letter each; a null text is empty.

    A: fewer than 200 words. B: fewer than half of the words are different ones. C: more than 3 of 100 characters are A-Z.
    D: any of #$%&*|. Words are runs of characters other than ASCII white space; upper and lower case differ.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("different")))[0]
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": sizes["all"] < 200, "B": 100 * sizes["different"] < 50 * sizes["all"], "C": 100 * capitals > 3 * F.length(text), "D": text.rlike("[#$%&*|]")}


def first_copies(docs: DataFrame, id_col: str = "doc_id", digest_col: str = "digest") -> DataFrame:
    """(id, digest) of the smallest id of each digest; null ids come last. Copies are merged before any shuffle."""
    return docs.groupBy(digest_col).agg(F.min(id_col).alias(id_col))
