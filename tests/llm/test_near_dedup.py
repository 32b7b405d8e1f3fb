import random
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from sponsorlab.llm import near_dedup
from sponsorlab.llm.components import connected_components
from tests.llm.conftest import prose


def simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(points, radius):
    """Smallest reachable id for (id, fingerprint) pairs, by comparing all pairs."""
    label = {i: i for i, _ in points}
    changed = True
    while changed:
        changed = False
        for i, a in points:
            for j, b in points:
                if (a ^ b).bit_count() <= radius and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def test_matches_brute_force(make_docs):
    texts = [prose(n, 200) for n in range(12)]
    texts += [t.replace("7", "8", k + 1) for k, t in enumerate(texts[:8])]
    texts += [texts[3]] * 5 + [None, "", " \n\t", "One", "one", "Ä b c", prose(90, 30_000)]
    expected = components(list(enumerate(map(simhash, texts))), 4)
    rows = near_dedup.near_duplicates(make_docs(texts)).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{simhash(t):016x}" for i, t in enumerate(texts)}
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert len(set(expected.values())) < len(texts) - 8


def test_empty_table(make_docs):
    assert near_dedup.near_duplicates(make_docs([])).collect() == []


@pytest.mark.parametrize("radius", [0, 2, 4, 7])
def test_pairs_within_the_radius_share_a_shard(radius):
    rng = random.Random(radius)
    left = [rng.getrandbits(64) for _ in range(400)]
    right = [x ^ sum(1 << b for b in rng.sample(range(64), radius)) for x in left]
    bits = np.array(left + right, np.uint64)
    shared = set()
    for tree in range(near_dedup.TREES):
        rows, shards = near_dedup.assign_shards(bits, tree, 9, radius // near_dedup.TREES)
        at = [set() for _ in bits]
        for row, shard in zip(rows.tolist(), shards.tolist()):
            at[row].add(shard)
        shared |= {i for i in range(400) if at[i] & at[i + 400]}
        assert max(np.bincount(shards)) < 300
    assert len(shared) == 400


def test_links_of_a_shard_join_all_close_fingerprints():
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(150)]
    bits = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for c in centres for _ in range(6)})
    a, b = near_dedup.link_shard(np.array(bits, np.uint64), 4)
    assert len(a) < len(bits)
    expected = components([(x, x) for x in bits], 4)
    groups = {x: {x} for x in bits}
    for x, y in zip(a.tolist(), b.tolist()):
        merged = groups[x] | groups[y]
        for z in merged:
            groups[z] = merged
    assert {x: min(groups[x]) for x in bits} == expected


def test_many_shards_find_every_chain(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SHARD_ROWS", 40)
    rng = random.Random(9)
    bits = [rng.getrandbits(64) for _ in range(500)]
    for step in range(100):  # a chain: each fingerprint four bits from the one before
        bits.append(bits[-1] ^ sum(1 << b for b in rng.sample(range(64), 4)))
    signed = [b - 2**64 if b >= 2**63 else b for b in bits]
    links = near_dedup.fingerprint_links(spark.createDataFrame([(b,) for b in signed], "bits long"), 4)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    chain = signed[499:]
    assert {roots[b] for b in chain} == {min(chain)}
    assert len(roots) == 101


def test_components_of_small_graphs(spark):
    links = [(1, 2), (2, 3), (5, 4), (7, 7), (None, 3), (9, 1), (2, 1)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 9: 1, 4: 4, 5: 4}


def test_stage_keeps_one_row_of_each_group(spark, make_docs):
    a, b, c, d = (prose(n, 300) for n in range(4))
    rows = [(1, a), (1, a), (2, a), (2, b), (3, c), (3, c), (3, d), (4, d), (5, prose(5, 300)), (None, a), (None, a)]
    docs = make_docs(rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(1, a), (2, b), (3, c), (3, d), (5, prose(5, 300)), (None, a), (None, a)])


def test_texts_are_taken_a_megabyte_at_a_time():
    import pyarrow as pa

    from sponsorlab.llm.near_dedup import fingerprint_batches
    from sponsorlab.llm.toxicity import SeverityModel, severity_batches

    # Made-up texts of 600,000 characters each.
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(4)), "text": ["word " * 120_000] * 4})
    model = SeverityModel(np.array([1]), np.array([0.5]), np.array([1.0]))
    for out in (fingerprint_batches(iter([batch]), 4), severity_batches(iter([batch]), model)):
        assert [b.num_rows for b in out] == [2, 2]
