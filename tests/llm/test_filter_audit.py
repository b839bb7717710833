"""The filter audit against running every order of the filters one after another."""

import re
from collections import Counter
from itertools import permutations

import pytest

from tickledger.llm.filter_audit import FILTERS, audit, text_failures

VARIED = " ".join(f"w{i}" for i in range(60))


def rows() -> list[tuple]:
    """doc_id, text, source and a column named like one that the operator uses; texts fail none, one or several filters."""
    texts = [VARIED, VARIED, VARIED.upper(), "short", "short # one", "", None, "same " * 60, "same " * 60 + "#", "A" * 30_000, "文字 ß\x1f\n" * 20]
    found = [(i, text, ("news", "web", None, "")[i % 4], 1) for i, text in enumerate(texts + texts[:5])]
    return [*found, found[2], found[7], (None, "short", "news", 1), (None, None, None, None)]


def failed(row: tuple, first: dict[str, int]) -> str:
    doc_id, text, _, _ = row
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        bool(re.search(r"[#$%&*|]", text)),
        doc_id is not None and doc_id > first[text],
    )
    return "".join(name for name, fails in zip(FILTERS, checks) if fails)


def expected(documents: list[tuple], labels: dict[int, tuple[int, int]]) -> list[tuple]:
    first: dict[str, int] = {}
    for doc_id, text, _, _ in documents:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    parts: dict[str, list] = {}
    for row in documents:
        parts.setdefault(row[2] or "", []).append((failed(row, first), *labels.get(row[0], (None, None))))
    found = []
    for part, held in parts.items():
        steps, total = [], Counter()
        for order in permutations(FILTERS):
            left = held
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                total[name] += len(removed)
                redundant = sum(name in fails for fails, _, _ in held) - len(removed)
                alone = sum(fails == name for fails, _, _ in held)
                good, toxic = sum(row[1] == 1 for row in removed), sum(row[2] == 1 for row in removed)
                steps.append((part, "".join(order), step, len(left), len(removed), redundant, alone, good, toxic, name))
        found += [(*step, total[name]) for *step, name in steps]
    return sorted(found)


@pytest.mark.parametrize("documents", [rows(), rows()[:1], []])
def test_steps_of_every_order(spark, documents):
    labels = {0: (1, 0), 1: (1, 1), 4: (0, 1), 5: (1, 0), 9: (None, 1)}
    frame = spark.createDataFrame(documents, "doc_id long, text string, source string, digest int")
    repeated = [(i, *both) for i, both in labels.items()] + [(0, 1, 1), (None, 1, 1)]
    found = audit(text_failures(frame), spark.createDataFrame(repeated, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, found.collect())) == expected(documents, labels)
