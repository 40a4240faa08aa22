import hashlib
import math
import os
import random
import zlib
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import queries
from tessera.llm.clustering import cluster_vectors
from tessera.llm.manifest import GrowingTree, dataset_manifest, witness
from tessera.llm.packing import Packer, Piece, pack_documents

DOCS = "doc_id long, source string, lang string, n_chars int, text string, start string, leaf string, offset int"


def _documents(n: int) -> list[tuple]:
    """Made-up documents with nulls, repeated rows and ids, very long texts and columns that clash with results."""
    random.seed(n)
    rows = []
    for i in range(n):
        text = random.choice([None, "", "a\nb\n", "é<|endoftext|> \n x", " ".join(random.choices(["tar", "Öl", "12", "?!\n"], k=random.randint(1, 900)))])
        source = random.choice(["web", "web", "web", "", None, "Zoo", "ä"])
        rows.append((i if random.random() < 0.95 else random.choice([None, 7]), source, None, len(text or ""), text, "s", "l", 1))
    return rows + rows[:3] + [(n, "web", "en", 1, "word " * 20_000, None, None, None)] * (n > 0)


@pytest.mark.parametrize("n", [0, 1, 300])
def test_sequences_hold_every_token_once_and_without_padding(spark, n):
    rows = _documents(n)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"row long, {DOCS}").repartition(3)
    pieces = pack_documents(df, ranks, key="row").collect()
    documents, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        before = documents.setdefault(p.row, b"")
        assert len(before) == 4 * p.start and len(p.ids) == 4 * p.length > 0
        documents[p.row] += p.ids
        sequences.setdefault(p.sequence_id, []).append(p)
    for i, row in enumerate(rows):
        ids = [*tokenizer.encode(row[4] or "", add_special_tokens=False).ids, 1]
        assert documents[i] == np.array(ids, "<u4").tobytes()
    assert all(4 * p.doc_tokens == len(documents[p.row]) for p in pieces)
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert parts[0].offset == 0 and all(a.offset + a.length == b.offset for a, b in pairwise(parts))
        length = sum(p.length for p in parts)
        assert length <= 2048 and length & (length - 1) == 0
    assert pack_documents(df, ranks).select("doc_id").distinct().count() == len({r[0] for r in rows})


def test_documents_go_to_the_level_with_the_least_sum_of_squares():
    random.seed(5)
    packer, levels = Packer(16, most_open=10_000), [0] * 17
    for i in range(400):
        length = random.randint(1, 15)
        after = {}
        for level in [0, *(h for h in range(1, 17 - length) if levels[h])]:
            trial = levels.copy()
            trial[level] -= 1
            trial[level + length] += 1
            after[level] = sum(c * c for c in trial[1:16])
        best = max(h for h in after if after[h] == min(after.values()))
        levels[best] -= 1
        levels[best + length] += 1
        packer.add(Piece(i, 0, bytes(4 * length), length))
        assert [len(packer._open[h]) for h in range(1, 16)] == levels[1:16]
    few = Packer(16, most_open=3)
    for i in range(50):
        few.add(Piece(i, 0, bytes(4 * 9), 9))
        assert sum(map(len, few._open.values())) <= 4
    few.close()
    assert sum(len(p.ids) for window in few.full for p in window) == 50 * 36


def test_clusters_equal_plain_arithmetic(spark):
    random.seed(6)
    rows = [(i, [random.gauss(0, 1) for _ in range(4)], "x") for i in range(60)]
    rows += [(None, [0.5, 0.5, 0.5, 0.5], "x"), (3, [9.0, 9.0, 9.0, 9.0], "x"), rows[5], (70, None, "x"), (71, [1.0] * 3, "x"), (72, [1.0, None, 1.0, 1.0], "x"),
             (73, [math.nan] * 4, "x"), (74, [-math.inf] * 4, "x")]
    schema = "vec_id long, embedding array<double>, cluster string"
    got = cluster_vectors(spark.createDataFrame(rows, schema).repartition(4), size=4, clusters=5, rounds=3).collect()
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:5]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(3):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, members in groups.items():
            centroids[i] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    want = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {c: sum(d for _, k, d in want if k == c) for _, c, _ in want}
    want = [(str(i), c, d, inertia[c], sum(inertia.values()), centroids[c]) for i, c, d in want]
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(want)
    assert cluster_vectors(spark.createDataFrame([], schema), size=4).count() == 0
    assert cluster_vectors(spark.createDataFrame(rows[:2], schema), size=4).count() == 2


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """Root, and for each node the others of its run on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for k, i in enumerate(at):
            paths[k].append([n for j, n in enumerate(runs[i // 3]) if j != i % 3])
        at, nodes = [i // 3 for i in at], [_hash(*run) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("block_levels", [1, 2, 9])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, tmp_path, block_levels):
    monkeypatch.setattr("tessera.llm.manifest.BLOCK_LEVELS", block_levels)
    rows = _documents(40)
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))

    def leaf(row, text):
        return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[2], row[3], text)))

    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r, r[4])))
    sources = {}
    for r in order:
        sources.setdefault(r[1], []).append(r)
    trees = [_tree([leaf(r, r[4]) for r in group]) for group in sources.values()]
    root, tops = _tree([t[0] for t in trees])
    want = []
    for (subroot, paths), top, group in zip(trees, tops, sources.values(), strict=True):
        for r, path in zip(group, paths, strict=True):
            damaged = r[0] is not None and zlib.crc32(str(r[0]).encode()) % 2 == 0
            verified = not damaged or "\n" not in (r[4] or "")
            want.append((str(r[0]), leaf(r, r[4]), subroot, root, _hash(*(h for level in path + top for h in level)), verified))
    got = queries.document_manifest(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == sorted(want)
    assert all((r.folded_root == root) == r.verified for r in got)


def test_manifest_of_nothing_is_empty(spark):
    assert dataset_manifest(spark.createDataFrame([], DOCS), ["text"]).count() == 0


def test_witnesses_grow_with_their_siblings():
    tree = GrowingTree()
    leaves = [tree.append(str(i)) for i in range(2)]
    assert [n.around for n in leaves] == ["-1", "0-"]
    last = tree.append("2")
    assert witness(leaves[0]) == ["-12"] and witness(last) == ["01-"]
