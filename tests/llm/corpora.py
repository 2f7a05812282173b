"""Small corpora for the tests: ordinary texts, copies, and odd rows. All texts are made up for the tests."""

import random

SPOKEN = "river stone light under garden winter paper silver morning kettle window engine market basket copper".split()

ODD_TEXTS = [None, "", "   \n\t ", "one", "two words", "A b C d", "a b c d", "ünï cödé wörds ünï cödé wörds", "x" * 5000,
             "\x00nul and \x0bvertical tab", "emoji 👩‍👩‍👧 family 🎉🎉", "\n\n\nblank lines\n\n", "same same same same same same same same same"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(SPOKEN) + rng.choice(["", "s", "ed", "ly", "er"]) for _ in range(words))


def edited(rng: random.Random, text: str, share: float) -> str:
    return " ".join(sentence(rng, 1) if rng.random() < share else w for w in text.split(" "))


def near_copies(seed: int, groups: int = 6, size: int = 12) -> list[tuple[int, str | None]]:
    """(doc_id, text): groups of copies with few to many edits, unrelated texts and odd texts, ids out of order."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randint(5, 90)) for _ in range(30)] + ODD_TEXTS + ODD_TEXTS[:4]
    for _ in range(groups):
        base = sentence(rng, rng.randint(20, 120))
        texts += [base, base.upper()] + [edited(rng, base, rng.choice([0.01, 0.02, 0.04, 0.1])) for _ in range(size)]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))
