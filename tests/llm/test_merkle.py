from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from cohortlens.llm import merkle


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Top digest and, per node, its siblings level by level."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    proofs[leaf].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [h(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def expected(rows):
    """Plain version of `document_proofs`."""
    def leaf(r, text):
        values = [r["doc_id"], r["source"], r["lang"], r["n_chars"], text]
        return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    groups = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0)):
        groups.setdefault(r["lang"], []).append(r)
    langs = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = [tree([leaf(r, r["text"]) for r in groups[k]]) for k in langs]
    root, tops = tree([t[0] for t in trees])
    out = []
    for lang, (subroot, proofs), top in zip(langs, trees, tops):
        for r, proof in zip(groups[lang], proofs):
            text, path = r["text"], proof + top
            if text is not None and r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(r, text)
            for before, after in path:
                folded = h(*before, folded, *after)
            out.append((r["doc_id"], leaf(r, r["text"]), subroot, root, h(*[x for b, a in path for x in b + a]), folded,
                        folded == root))
    return sorted(out, key=str)


def found(spark, folder):
    return sorted((tuple(r) for r in merkle.document_proofs(spark, folder).collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{path}/documents.parquet").collect()
    got = found(spark, path)
    assert got == expected(rows) and {r[-1] for r in got} == {True, False}


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "b": 9, "é": 64, "z": 65}, {f"l{i}": 1 + i % 3 for i in range(70)}])
def test_shapes(spark, scratch_dir, sizes):
    rows = [(1000 * g + i, f"Text {i}" if i % 5 else None, lang, None, i) for g, (lang, n) in enumerate(sizes.items())
            for i in range(n)]
    df = spark.createDataFrame(rows, SCHEMA)
    df.selectExpr("*", "1 AS rank", "2 AS size", "'x' AS digest").write.parquet(f"{scratch_dir}/documents.parquet")
    assert found(spark, scratch_dir) == expected(df.collect())


def test_repeated_rows_and_none(spark, scratch_dir):
    # 70 equal rows make equal nodes; null ids come first.
    rows = [(7, "Same", "en", "s", 4)] * 70 + [(None, "Same", "en", "s", 4)] * 2 + [(8, None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    df.write.parquet(f"{scratch_dir}/a/documents.parquet")
    assert found(spark, f"{scratch_dir}/a") == expected(df.collect())
    df.limit(0).write.parquet(f"{scratch_dir}/b/documents.parquet")
    assert found(spark, f"{scratch_dir}/b") == []
