"""Test the Merkle manifest against reference trees built level by level in pure Python. All rows are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from postharbor.llm import manifest
from postharbor.llm.manifest import Manifest, folded_root, verify_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    create_edge_case_documents,
)
from tests.support import collect_sorted_rows, create_df

COLUMNS = ("doc_id", "text", "source")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_leaf_hash(values):
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(leaves, fan_out):
    """Return the Merkle root and each leaf's proof: its left and right siblings at every level."""
    level, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(level) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % fan_out
            proof.append(
                ("".join(level[start:pos]), "".join(level[pos + 1 : start + fan_out]))
            )
        level = [
            digest("".join(level[start : start + fan_out]))
            for start in range(0, len(level), fan_out)
        ]
        positions = [pos // fan_out for pos in positions]
    return level[0], proofs


def reference_manifest(entries, fan_out=3):
    """Extend each (doc_id, source, leaf) entry with its subroot, root and proof."""
    by_source = defaultdict(list)
    for doc_id, source, leaf in sorted(
        entries, key=lambda entry: (entry[0] is not None, entry[0] or 0, entry[2])
    ):
        by_source[source].append((doc_id, source, leaf))
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        reference_merkle_tree([leaf for _, _, leaf in by_source[source]], fan_out)
        for source in sources
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (*entry, subroot, root, proof + subroot_proof)
        for source, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for entry, proof in zip(by_source[source], proofs)
    ]


def assert_matches_reference_manifest(doc_manifest, rows, fan_out=3):
    expected = reference_manifest(
        [(row[0], row[2], compute_leaf_hash(row)) for row in rows], fan_out
    )
    proofs = [
        (*row[:-1], list(map(tuple, row[-1])))
        for row in doc_manifest.proofs().collect()
    ]
    assert sorted(proofs, key=repr) == sorted(expected, key=repr)
    assert set(collect_sorted_rows(doc_manifest.subroots())) == {
        (row[1], row[3]) for row in expected
    }


@pytest.mark.parametrize(("fan_out", "block_nodes"), [(3, 9), (2, 4), (5, 2)])
def test_trees_of_varying_size_match_reference_across_blocks_and_partitions(
    spark, monkeypatch, fan_out, block_nodes
):
    monkeypatch.setattr(manifest, "BLOCK_NODES", block_nodes)
    # The last two source names sort differently in UTF-8 and UTF-16.
    sizes = {f"s{size}": size for size in (1, 2, 3, 4, 8, 9, 10, 27, 28)} | {
        None: 5,
        "": 1,
        "￮": 82,
        "🙂": 2,
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (i * 37 % 191 - 90, f"text {i}", source) for i, source in enumerate(sources)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_matches_reference_manifest(
            Manifest(create_df(spark, DOCUMENTS_SCHEMA, rows), COLUMNS, fan_out),
            rows,
            fan_out,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_all_edge_case_rows_are_included_and_verified(spark):
    doc_manifest = Manifest(create_edge_case_documents(spark), COLUMNS)
    assert_matches_reference_manifest(doc_manifest, EDGE_CASE_ROWS)
    assert collect_sorted_rows(
        doc_manifest.verify(create_edge_case_documents(spark)), "verified"
    ) == [(True,)] * len(EDGE_CASE_ROWS)


def test_distinguishes_changed_missing_and_added_rows(spark):
    rows = [
        (doc_id, f"text {doc_id}", "web" if doc_id % 3 else "books")
        for doc_id in range(10)
    ] + [(10, "", "web")]
    modified = [
        *rows[3:10],
        rows[3],
        (1, "text 1!", "web"),
        (2, "text 2", "books"),
        (10, None, "web"),
        (11, "new", "web"),
    ]
    doc_manifest = Manifest(create_df(spark, DOCUMENTS_SCHEMA, rows), COLUMNS)
    modified = create_df(spark, DOCUMENTS_SCHEMA, modified)
    results = doc_manifest.verify(modified).collect()
    assert sorted(row.doc_id for row in results if row.verified) == list(range(3, 10))
    assert [row.doc_id for row in results if row.folded_root is None] == [0]
    assert sorted(collect_sorted_rows(doc_manifest.unlisted(modified), "doc_id")) == [
        (1,),
        (2,),
        (10,),
        (11,),
    ]
    assert collect_sorted_rows(
        doc_manifest.proofs()
        .select(folded_root("leaf", "proof").alias("top"))
        .distinct()
    ) == [(doc_manifest.root,)]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark):
    row = (1, "alone", "web")
    df = create_df(spark, DOCUMENTS_SCHEMA, [row])
    assert collect_sorted_rows(Manifest(df, COLUMNS).verify(df)) == [
        (1, "web", *[compute_leaf_hash(row)] * 3, [], compute_leaf_hash(row), True)
    ]
    empty_manifest = Manifest(df.limit(0), COLUMNS)
    assert (
        empty_manifest.root,
        collect_sorted_rows(empty_manifest.verify(df)),
        empty_manifest.unlisted(df).count(),
    ) == (None, [], 1)


def test_verifies_row_subset_using_only_saved_proofs_and_root(spark, tmp_path):
    doc_manifest = Manifest(create_edge_case_documents(spark), COLUMNS)
    doc_manifest.proofs().write.parquet(str(tmp_path / "proofs"))
    proofs = spark.read.parquet(str(tmp_path / "proofs"))
    changed_row = (EDGE_CASE_ROWS[0][0], "changed", EDGE_CASE_ROWS[0][2])
    rows = [*EDGE_CASE_ROWS[::2], EDGE_CASE_ROWS[0], changed_row]
    received_df = create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "true AS verified", "'' AS leaf"
    )
    expected = [
        (row[0], compute_leaf_hash(row), rows.count(row), row != changed_row)
        for row in set(rows)
    ]
    assert collect_sorted_rows(
        verify_rows(received_df, proofs, doc_manifest.root, COLUMNS)
    ) == sorted(expected, key=repr)
    for case_proofs, root in [
        (proofs, digest("another dataset")),
        (proofs, None),
        (proofs.limit(0), doc_manifest.root),
    ]:
        assert set(
            collect_sorted_rows(
                verify_rows(received_df, case_proofs, root, COLUMNS), "verified"
            )
        ) == {(False,)}
    assert (
        collect_sorted_rows(
            verify_rows(received_df.limit(0), proofs, doc_manifest.root, COLUMNS)
        )
        == []
    )


def test_rejects_forged_row_whose_hash_is_embedded_in_another_row(spark):
    forged_row = (2, "forged", "web")
    root = compute_leaf_hash((1, compute_leaf_hash(forged_row), "web"))
    schema = "leaf string, proof array<struct<left: string, right: string>>"
    proofs = create_df(
        spark,
        schema,
        [(compute_leaf_hash(forged_row), [{"left": "1:164:", "right": "3:web"}])],
    )
    assert proofs.select(folded_root("leaf", "proof")).first()[0] == root
    assert collect_sorted_rows(
        verify_rows(
            create_df(spark, DOCUMENTS_SCHEMA, [forged_row]), proofs, root, COLUMNS
        ),
        "verified",
    ) == [(False,)]


def test_rejects_fan_out_below_two(spark):
    with pytest.raises(ValueError, match="two children"):
        Manifest(create_edge_case_documents(spark), COLUMNS, fan_out=1)
