"""SimHash fingerprints and their components, against plain Python on small made-up texts."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash

from citysift.llm import simhash
from tests.llm.test_corpus_operators import passage


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(rows: list[tuple[int | None, int]], radius: int) -> list[int | None]:
    reach = [{i} for i in range(len(rows))]
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= radius and reach[i] is not reach[j]:
                reach[i] |= reach[j]
                for k in reach[i]:
                    reach[k] = reach[i]
    return [min((rows[j][0] for j in group if rows[j][0] is not None), default=None) for group in reach]


def test_components_equal_plain_comparison(spark):
    base = passage(1, 600).split()
    near = [" ".join([*base[:k], "Éa", *base[k + 1 :]]) for k in range(0, 600, 50)]  # each differs in one word
    texts = [None, "", " \n", "One TWO", "one two", "ÀB cd", *near, " ".join(base), passage(2, 5000), *[passage(k, 40) for k in range(3, 60)]]
    rows = [(None if i == 7 else 1000 - i, text, "x") for i, text in enumerate([*texts, texts[8]])]
    rows.append(rows[9])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    found = simhash.link_near_copies(docs)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    plain = [(i, plain_fingerprint(text)) for i, text, _ in rows]
    expected = [(i, f, c) for (i, f), c in zip(plain, plain_components(plain, 4))]
    assert sorted(((i, f % 2**64, c) for i, f, c in found.collect()), key=str) == sorted(expected, key=str)
    assert len({c for _, _, c in expected[6:18]}) < 12  # near copies were found at all
    assert simhash.link_near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("least_tile", [7, 4096])
def test_no_link_is_lost_between_tiles(spark, monkeypatch, least_tile):
    monkeypatch.setattr(simhash, "LEAST_TILE", least_tile)
    random = np.random.RandomState(3)
    seeds = random.randint(0, 2**63, 60, np.int64)
    flips = [int(s) ^ sum(1 << int(b) for b in random.choice(63, k, replace=False)) for s in seeds for k in range(7)]
    values = sorted({*flips, 0, -1, 1, -2})
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint bigint")).collect()
    label = {v: v for v in values}
    for a, b in [*links, *links, *links, *links]:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = {v: new if c == old else c for v, c in label.items()}
    assert [label[v] for v in values] == plain_components([(v, v % 2**64) for v in values], 4)


def test_close_pairs_are_exact():
    random = np.random.RandomState(4)
    a, b = (random.randint(0, 2**63, 1500, np.int64).astype(np.uint64) & np.uint64(0xFFFFF) for _ in range(2))
    found = {(int(i), int(j)) for i, j in zip(*map(np.concatenate, zip(*simhash.close_pairs(a, b, 3))))}
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(np.bitwise_count(a[:, None] ^ b) <= 3))))
