from collections import Counter, defaultdict

import pytest

from sponsorlab.llm import decontamination, mixing
from tests.llm.conftest import prose


def similarity(a, b):
    """Weighted Jaccard similarity of the five-word shingles of two word lists."""
    a, b = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (a, b))
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def test_leaks_match_all_windows(spark, make_docs):
    items = [prose(n, 30 + n, start=500) for n in range(6)] + ["too short", None, "", prose(29, 60)]
    moved = items[9].split()[10:] + items[9].split()[:10]
    near = items[1].split()
    near[2] = "changed"
    far = items[2].split()
    far[8] = far[20] = "changed"
    texts = [f"{prose(20, 50)} {items[0].upper()}. {prose(21, 9)}", f"{prose(22, 7)} {' '.join(near)} {prose(23, 40)}",
             f"{prose(24, 7)} {' '.join(far)}", items[3], prose(25, 300), None, "", "too short",
             f"{prose(26, 30_000)} {items[4]}", f"{prose(27, 80)} {' '.join(moved)} {prose(28, 80)}", " ".join(moved)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontamination.benchmark_leaks(make_docs(texts), benchmark).collect()
    expected = set()
    for d, text in enumerate(texts):
        words = (text or "").lower().replace(".", "").split()
        for i in [*range(6), 9]:
            item = items[i].split()
            starts = range(max(len(words) - len(item), 0) + 1)
            if max(similarity(words[s:s + len(item)], item) for s in starts) >= 0.8:
                expected.add((d, i))
    assert {(r.doc_id, r.item_id) for r in rows} == expected
    assert {(1, 1), (8, 4), (9, 9)} <= expected and (2, 2) not in expected
    assert decontamination.benchmark_leaks(make_docs([]), benchmark).collect() == []


def plain_targets(sizes, weights, share, most):
    """Targets by sharing the excess again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full
    return target


def test_mix_meets_its_targets(make_docs):
    docs = make_docs([(n // 2 if n < 9 else n, prose(n, 10 + n * 7)) for n in range(90)] + [(200, None), (200, None), (201, " ")])
    source = {(r.doc_id, r.text): r.source for r in docs.collect()}
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").split())
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 93 and all(r.taken <= 2 * r["size"] for r in rows)
    expected = plain_targets(sizes, [3, 1, 2], 1.5, 2)
    assert {(r.source_size, round(r.target, 3)) for r in rows} == {(sizes[s], round(t, 3)) for s, t in expected.items()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
    for s, target in expected.items():
        assert words[s] == pytest.approx(target, abs=2 * mixing.BLOCK_WORDS)
        assert words[s] == sum(r.taken for r in rows if r.source_size == sizes[s])
    assert set(source.values()) == set(words)
    assert mixing.mix_sources(make_docs([])).collect() == mixing.mixed_documents(make_docs([])).collect() == []
