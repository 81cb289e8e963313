"""The manifest of small made-up tables, against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from citysift.llm import merkle_manifest as manifest

SCHEMA = "doc_id bigint, lang string, text string, root string, size string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def plain_leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


@pytest.mark.parametrize("n", [1, 2, 3, 7, 8, 9, 21])
def test_witnesses_of_a_block_lead_to_its_root(n):
    leaves = [digest(str(i)) for i in range(n)]
    for height in (None, 5):
        root, witnesses = manifest.append_block(leaves, height)
        if height is None:
            assert root == plain_root(leaves)
        for i, (leaf, witness) in enumerate(zip(leaves, witnesses)):
            for level, sibling in enumerate(witness):
                other = [] if sibling is None else [sibling.hex()]
                leaf = digest(*(other + [leaf] if i >> level & 1 else [leaf] + other))
            assert leaf == root


@pytest.mark.parametrize("height", [1, 2, 10])
def test_roots_and_verification(spark, height):
    rows = [(i, ["en", "é", None, "zz"][i % 7 % 4], f"text {i}", "x", None) for i in range(45)]
    rows += [(None, "en", None, None, None), (3, "zz", "text 3", None, None), (3, "zz", "text 3", None, None), (50, "", "", None, None)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.row_digest("doc_id", "lang", "text"))
    found = manifest.build_manifest(table, height=height)
    changed = F.when(F.col("doc_id") == 8, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    got = found.withColumns({"same": manifest.folded_root("leaf"), "folded": manifest.folded_root(changed)}).collect()
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(*row[:3])))
    roots = {lang: plain_root([leaf for *_, leaf in sorted(members)]) for lang, members in groups.items()}
    root = plain_root([roots[lang] for lang in sorted(roots, key=lambda lang: (lang is not None, (lang or "").encode()))])
    assert len(got) == len(rows)
    for row in got:
        assert (row["subroot"], row["root"], row["same"]) == (roots[row["lang"]], root, root)
        assert (row["folded"] == root) == (row["doc_id"] != 8)


def test_partitioning_does_not_matter_and_empty_tables_pass(spark):
    table = spark.range(30).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    roots = {manifest.build_manifest(table.repartition(n)).first()["root"] for n in (1, 5)}
    assert len(roots) == 1
    assert manifest.build_manifest(table.limit(0)).count() == 0
