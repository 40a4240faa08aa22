import random

import numpy as np
import xxhash

from tessera.llm.simhash import fingerprint, link_fingerprints, near_duplicate_groups
from tessera.operators.components import connected_components


def _plain(text, width=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    runs = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_the_plain_definition():
    random.seed(4)
    for text in ["", None, "one", "Two WORDS", "É A b c", *(" ".join(random.choices("abcDEFgh", k=n)) for n in (3, 4, 50, 300))]:
        assert fingerprint(None if text is None else text.encode()) % (1 << 64) == _plain(text)


def test_links_lose_no_pair(spark):
    random.seed(5)
    prints = {0, (1 << 64) - 1, 7}
    while len(prints) < 600:
        base = random.choice(sorted(prints)) if random.random() < 0.7 else random.getrandbits(64)
        prints.add(base ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 5))))
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    distinct = spark.createDataFrame(signed, "bits long, node long")
    for bits in (0, 1, 3):
        got = {tuple(sorted(r)) for r in link_fingerprints(distinct, bits).collect()}
        want = {(i, j) for j in range(600) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= bits}
        assert got == want


def test_components_of_paths_stars_and_loops(spark):
    rng = np.random.default_rng(6)
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(200, 260)]
    loose = [tuple(map(int, rng.integers(1000, 1100, 2))) for _ in range(60)]
    links = path + star + loose + [(7, 7)]
    root = {n: n for pair in links for n in pair}
    for _ in range(100):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    alone = {n for n in root if all(n not in pair or pair[0] == pair[1] for pair in links)}
    assert got == {n: r for n, r in root.items() if n not in alone}


def test_groups_with_odd_rows(spark):
    rows = [(3, "a b c d"), (1, "A b C d"), (9, None), (8, ""), (5, "  \n"), (None, "a b c d"), (None, "other words here"), (3, "a b c d")]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, bits string, node string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(df).collect()), key=str)
    assert got == sorted([(3, 1), (1, 1), (9, 5), (8, 5), (5, 5), (None, 1), (None, None), (3, 1)], key=str)
    assert near_duplicate_groups(df.where("false")).count() == 0
