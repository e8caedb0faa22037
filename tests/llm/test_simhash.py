import re

import xxhash
from samples import SCHEMA, documents, odd_texts

from riskline.llm.components import connected_components
from riskline.llm.simhash import close_fingerprints, near_duplicate_groups

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(values, bits):
    """Least index reachable from each value, by comparing all pairs."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= bits:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in near_duplicate_groups(documents(spark, texts)).collect()}
    prints = [fingerprint(t) for t in texts]
    for i, root in enumerate(classes(prints, 2)):
        assert (got[i].fingerprint, got[i].component_id) == (f"{prints[i]:016x}", root)
    assert near_duplicate_groups(documents(spark, texts)).count() == len(texts) + 2


def test_links_in_dense_and_sparse_cells(spark):
    import random

    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(200)] + [0, 2**64 - 1, 1 << 63, 1 << 62, 3]
    for _ in range(300):
        values.append(rng.choice(values) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values += [values[0] ^ (1 << i) ^ (1 << j) for i in range(8) for j in range(i)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    table = spark.createDataFrame([(v,) for v in values], "x long")
    for bits in (1, 2):
        want = [values[r] for r in classes([v % 2**64 for v in values], bits)]
        for dense in (0, 32, 10**6):
            roots = {r.node: r.root for r in connected_components(close_fingerprints(table, bits, dense)).collect()}
            assert [roots.get(v, v) for v in values] == want


def test_components_of_a_long_chain_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (5, 3), (3, 5), (9, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {n: r for n, r in got.items() if n != r} == {**dict.fromkeys(range(101, 161), 100), 5: 3, 9: 3}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
