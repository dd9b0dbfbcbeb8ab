"""Fingerprint texts with a Merkle tree over their paragraphs and sections.

Each line is a paragraph. A section ends after a blank line, and also after one in eight paragraphs,
selected by hash. This content-defined chunking splits unstructured texts too, and keeps insertions
from shifting later sections. Each node is the SHA-256 of a one-letter level prefix and its content.
Equal roots imply equal texts; when roots differ, only unmatched sections are searched for edits.

All logic uses column expressions. A tree is a struct of ``root``, ``n_chars`` and ``sections``; a
section has a ``hash`` and ``paragraphs``; a paragraph has a ``hash``, ``number`` and ``n_chars``.
Character counts include a newline after each paragraph.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    max_by,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.functions.vectors import let
from tillbook.llm.columns import array_sum

# A paragraph ends a section if its hex digest sorts below this string (1 in 8 hashes).
_SECTION_BOUNDARY_THRESHOLD = "2"


def fingerprint(documents: DataFrame) -> DataFrame:
    """Add each text's Merkle ``tree``, and its root hash as ``fingerprint``.

    A null text is treated as empty, giving a tree with a single empty paragraph. The tree depends
    only on the text, so duplicate rows get identical trees and ids are ignored.
    """
    with_tree = documents.withColumn("tree", build_merkle_tree(col("text")))
    return with_tree.withColumn("fingerprint", col("tree.root"))


def diff_fingerprints(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two ``fingerprint`` outputs, returning the ``compare_trees`` result per changed id.

    Ids that are null or present in only one input are excluded. If an id has multiple texts, the
    one with the greatest fingerprint is used.
    """
    old_trees, new_trees = (
        trees.groupBy("doc_id").agg(max_by("tree", "fingerprint").alias(name))
        for name, trees in {"old": old_df, "new": new_df}.items()
    )
    changed = old_trees.join(new_trees, "doc_id").filter("old.root != new.root")
    return changed.select(
        "doc_id", inline(array(compare_trees(col("old"), col("new"))))
    )


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree for a text."""

    def build_leaf(line: Column, line_number: Column) -> Column:
        return struct(
            _digest("p", line).alias("hash"),
            line_number.alias("number"),
            (length(line) + 1).alias("n_chars"),
        )

    def build_tree(paragraphs: Column) -> Column:
        return let(
            _build_sections(paragraphs),
            lambda sections: struct(
                _digest("d", array_join(sections["hash"], "")).alias("root"),
                array_sum(paragraphs["n_chars"]).alias("n_chars"),
                sections.alias("sections"),
            ),
        )

    return let(transform(split(coalesce(text, lit("")), "\n"), build_leaf), build_tree)


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two trees, returning a struct of ``likeness``, ``removed`` and ``added``.

    ``removed`` and ``added`` hold the zero-based indices of unmatched old and new paragraphs; for
    duplicates, the later occurrences are reported. ``likeness`` is the fraction of both texts'
    characters that are in matched paragraphs, so reordering paragraphs does not reduce it.
    """

    def compute_diff(trees: Column) -> Column:
        old_tree, new_tree = trees[0], trees[1]

        def get_candidates(tree: Column, other_tree: Column) -> Column:
            changed_sections = _find_unmatched_nodes(
                tree["sections"], other_tree["sections"]
            )
            is_unchanged = old_tree["root"] == new_tree["root"]
            return when(is_unchanged, array()).otherwise(
                flatten(changed_sections["paragraphs"])
            )

        def diff_leaves(leaves: Column) -> Column:
            return array(
                _find_unmatched_nodes(leaves[0], leaves[1]),
                _find_unmatched_nodes(leaves[1], leaves[0]),
            )

        def summarize(edits: Column) -> Column:
            changed_chars = array_sum(flatten(edits)["n_chars"])
            return struct(
                (1 - changed_chars / (old_tree["n_chars"] + new_tree["n_chars"])).alias(
                    "likeness"
                ),
                edits[0]["number"].alias("removed"),
                edits[1]["number"].alias("added"),
            )

        return let(
            let(
                array(
                    get_candidates(old_tree, new_tree),
                    get_candidates(new_tree, old_tree),
                ),
                diff_leaves,
            ),
            summarize,
        )

    return let(array(old, new), compute_diff)


def _digest(level: str, content: Column) -> Column:
    return sha2(concat(lit(level), content), 256)


def _build_sections(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        is_last = paragraph["number"] == size(paragraphs) - 1
        return (
            is_last
            | (paragraph["n_chars"] == 1)
            | (paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD)
        )

    def build_section(leaves: Column) -> Column:
        digest = _digest("s", array_join(leaves["hash"], ""))
        return struct(digest.alias("hash"), leaves.alias("paragraphs"))

    def split_sections(end_indices: Column) -> Column:
        def slice_section(end: Column, i: Column) -> Column:
            prev_end = coalesce(get(end_indices, i - 1), lit(-1))
            return let(F.slice(paragraphs, prev_end + 2, end - prev_end), build_section)

        return transform(end_indices, slice_section)

    return let(F.filter(paragraphs, is_section_end)["number"], split_sections)


def _find_unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the multiset difference ``nodes - other_nodes`` by hash, preserving order.

    Both arrays are sorted together to keep the cost near linear for very long texts. For each hash,
    the run from ``other_nodes`` then directly precedes the run from ``nodes``.
    """

    def tag_nodes(side_nodes: Column, is_own: bool) -> Column:
        return transform(
            side_nodes,
            lambda node, i: struct(
                node["hash"].alias("hash"), lit(is_own).alias("own"), i.alias("at")
            ),
        )

    def find_unmatched_indices(merged: Column) -> Column:
        def equals_prev(field: str, i: Column) -> Column:
            return get(merged, i)[field].eqNullSafe(get(merged, i - 1)[field])

        def collect_unmatched(boundaries: Column) -> Column:
            def get_unmatched_in_run(start: Column, run_idx: Column) -> Column:
                n_matched = when(
                    equals_prev("hash", start), start - get(boundaries, run_idx - 1)
                ).otherwise(0)
                n_unmatched = greatest(
                    get(boundaries, run_idx + 1) - start - n_matched, lit(0)
                )
                unmatched_indices = F.slice(merged, start + n_matched + 1, n_unmatched)[
                    "at"
                ]
                return when(get(merged, start)["own"], unmatched_indices).otherwise(
                    array()
                )

            return sort_array(flatten(transform(boundaries, get_unmatched_in_run)))

        indices = sequence(lit(0), size(merged))
        return let(
            F.filter(
                indices, lambda i: ~(equals_prev("hash", i) & equals_prev("own", i))
            ),
            collect_unmatched,
        )

    sorted_nodes = sort_array(
        concat(tag_nodes(other_nodes, False), tag_nodes(nodes, True))
    )
    return transform(let(sorted_nodes, find_unmatched_indices), lambda i: get(nodes, i))
