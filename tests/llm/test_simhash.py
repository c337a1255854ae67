"""Fingerprints and groups of near-duplicates against comparing all pairs."""

from __future__ import annotations

import re

import xxhash

from agora.llm.simhash import near_duplicates, without_near_duplicates
from tests.llm.conftest import invented


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_comparing_all_pairs(spark, odd_rows):
    """Ids of any size, NULL among them, name rows and groups."""
    long = invented(20, 3000)
    texts = [r[1] for r in odd_rows] + [long, long + " more", long.upper(), invented(21, 2), invented(22, 3)]
    ids = [2**63 - 1 - i if i % 3 else i for i in range(len(texts) - 3)] + [None, -5, 2**62]
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a, x in enumerate(prints):
        for b, y in enumerate(prints[:a]):
            if (x ^ y).bit_count() <= 2 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    names = {g: min((i for i, other in zip(ids, group) if other == g and i is not None), default=None) for g in group}
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string").repartition(3)
    order = lambda row: (row[0] is None, row)
    found = sorted(((r["doc_id"], r["simhash"] % 2**64, r["component_id"]) for r in near_duplicates(docs).collect()), key=order)
    assert found == sorted(((i, p, names[g]) for i, p, g in zip(ids, prints, group)), key=order)
    kept = without_near_duplicates(docs).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == sorted(n for n in names.values() if n is not None)
    assert len(kept) == len(names)
