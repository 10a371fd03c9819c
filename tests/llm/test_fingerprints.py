"""SimHash groups against comparisons of all pairs. All texts are made up for the tests."""

import random

import numpy as np
import xxhash

from vellum.llm import fingerprints


def fingerprint_by_counting(text):
    words = (text or "").lower().split()
    width = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + width]), 42) for i in range(len(words) - width + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def groups_of_all_pairs(nodes, links):
    group = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for one, other in links:
            least = min(group[one], group[other])
            changed |= group[one] != group[other]
            group[one] = group[other] = least
    return group


def scattered(rng, centres, around):
    """Fingerprints around some centres, each a few bits away."""
    prints = rng.choice(rng.integers(0, 2**64, centres, dtype=np.uint64), around)
    for _ in range(3):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, around).astype(np.uint64))
    return np.unique(prints)


def test_trees_join_the_same_groups_as_all_pairs():
    rng = np.random.default_rng(4)
    for centres in (1, 20, 900):
        prints = rng.permutation(scattered(rng, centres, 2500))
        near = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 2, 1)).tolist()
        expected = groups_of_all_pairs(range(len(prints)), near)
        links = []
        for _, places, visits in fingerprints.shards_of(prints, fingerprints.build_tree(prints[::5], 3)):
            one, other = fingerprints.spanning_links(prints[places], visits)
            assert len(one) < len(places)
            links += zip(places[one].tolist(), places[other].tolist())
        assert groups_of_all_pairs(range(len(prints)), links) == expected


def test_groups_of_documents(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SHARD_SIZE", 40)  # several shards
    rng = random.Random(2)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "Two words"), (4, "two  WORDS"), (None, "two words")]
    for _ in range(25):
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        for changes in range(4):
            rows.append((len(rows), " ".join(words)))
            words[rng.randrange(300)] = f"changed{changes}"
    rows += [(len(rows), "long text " * 50_000), rows[9]]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, node int, fingerprint string")
    found = fingerprints.group_by_fingerprint(table).collect()
    assert len(found) == len(rows)
    prints = {doc_id: fingerprint_by_counting(text) for doc_id, text in rows if doc_id is not None}
    near = [(one, other) for one in prints for other in prints if (prints[one] ^ prints[other]).bit_count() <= 2]
    expected = groups_of_all_pairs(prints, near)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.fingerprint % 2**64 == prints[3]
        else:
            assert (row.fingerprint % 2**64, row.component_id) == (prints[row.doc_id], expected[row.doc_id])
    assert len(set(expected.values())) < len(prints) - 20  # some near copies are linked
    assert fingerprints.group_by_fingerprint(table.limit(0)).count() == 0


def test_texts_of_one_document_tie_groups(spark):
    table = spark.createDataFrame([(1, "one thing"), (2, "another matter"), (3, "one thing"), (3, "another matter")],
                                  "doc_id long, text string")
    assert {row.component_id for row in fingerprints.group_by_fingerprint(table).collect()} == {1}
