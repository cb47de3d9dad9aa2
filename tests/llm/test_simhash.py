import random
from collections import Counter

import xxhash

from clicktrail.llm import simhash


def plain_simhash(text):
    words = [w for w in (text or "").encode().lower().split() if w]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def texts():
    rng = random.Random(4)
    base = [" ".join(rng.choice("alpha beta gamma delta epsilon Zeta éta".split()) for _ in range(120)) for _ in range(12)]
    near = [" ".join([*b.split()[:-1], "end"]) for b in base for _ in range(2)]
    return [None, "", " \n ", "one", "one two", "ONE two", *base, *near, *base[:3], "x " * 5000]


def test_groups_equal_brute_force(spark):
    rows = [(i * 3 % 101, t, "x") for i, t in enumerate(texts())] + [(None, "lone row without an id", "x"), (7, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicates(docs).collect()
    prints = [plain_simhash(t) for _, t, _ in rows]
    root = {p: p for p in prints}
    for _ in root:
        for a in root:
            root[a] = min(root[b] for b in root if (a ^ b).bit_count() <= 2)
    first = {}
    for (doc_id, _, _), p in zip(rows, prints):
        if doc_id is not None:
            first[root[p]] = min(first.get(root[p], doc_id), doc_id)
    want = [(d, f"{p:016x}", first.get(root[p])) for (d, _, _), p in zip(rows, prints)]
    assert Counter(map(tuple, got)) == Counter(want)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({root[p] for p in prints})


def test_masks_cover_every_pair_within_the_radius():
    masks = [m % 2**64 for m in simhash.covering_masks(2)]
    for a in range(64):
        for b in range(a, 64):
            assert any(not m & (1 << a | 1 << b) for m in masks)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0 == simhash.without_near_duplicates(docs).count()
