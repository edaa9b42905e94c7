"""Merkle fingerprints of documents, from built-in functions only.

A tree has four levels: sentences, paragraphs, sections and the root. Each node is the SHA-256 of its level's name
and its children's hashes. Roots are equal exactly when the texts are, and an edit changes only the branch above it.

A paragraph is a line. A section ends with an empty line, or with a paragraph whose hash says so. Boundaries thus
depend on content and not on position, so inserting a paragraph leaves the later sections as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from mansard.llm.documents import text_or_empty
from mansard.llm.lambdas import let

# Up to the next end mark, or 160 characters. The matches cover a paragraph without gaps.
_SENTENCE_PATTERN = r"[^.!?]{1,160}[.!?]*|[.!?]+"
# One hexadecimal hash in eight sorts below this.
_SECTION_BOUNDARY_THRESHOLD = "2"
_HASH_HEX_LENGTH = 64


def build_merkle_tree(text: Column) -> Column:
    """The tree of a text; null counts as the empty text, which is one empty paragraph.

    It has the ``root`` and the ``sections``. A section has a ``hash``, its ``first_line`` from 0 and its
    ``paragraphs``. A paragraph has a ``hash`` and its ``sentences``, each a hash followed by the sentence's length.
    """
    lines = split(coalesce(text, lit("")), "\n")
    sections = let(transform(lines, _build_paragraph_node), _build_section_nodes)
    return let(
        sections,
        lambda own: struct(
            _parent_hash("root", own["hash"]).alias("root"), own.alias("sections")
        ),
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Every row with its ``tree``, and the root as its ``fingerprint``.

    A null text has the tree of the empty one, and a long text is hashed whole. Rows are independent, so nothing is
    shuffled, repeated rows get equal trees and an empty table stays empty. Other columns pass through.
    """
    return docs.withColumn("tree", build_merkle_tree(text_or_empty())).withColumn(
        "fingerprint", col("tree")["root"]
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """How alike two trees are, from 0 to 1: the share of their characters that lies in sentences they both have.

    A repeated sentence counts once. Equal roots give 1, also for two empty texts.
    """

    def leaves(tree: Column) -> Column:
        return array_distinct(
            flatten(flatten(tree["sections"]["paragraphs"])["sentences"])
        )

    def characters(sentences: Column) -> Column:
        return aggregate(
            sentences,
            lit(0.0),
            lambda total, leaf: total
            + substr(leaf, lit(_HASH_HEX_LENGTH + 1)).cast("int"),
        )

    def shared(sides: Column) -> Column:
        return try_divide(
            2 * characters(array_intersect(sides[0], sides[1])),
            characters(flatten(sides)),
        )

    overlap = coalesce(let(array(leaves(left), leaves(right)), shared), lit(0.0))
    return when(left["root"] == right["root"], 1.0).otherwise(overlap)


def diff_trees(before: Column, after: Column) -> Column:
    """Where two trees differ, found by descending both from the root, but never into a branch that they share.

    The result has the ``sections``, and the ``paragraphs`` in them, that one tree has and the other lacks. Each has its
    ``first_line`` and ``n_lines`` in its own text, and its ``change``: removed or added. Of equal nodes, the last are
    taken for the surplus ones. Equal roots give two empty lists.
    """

    def sections(tree: Column, change: str) -> Column:
        def node(own: Column) -> Column:
            hashes = own["paragraphs"]["hash"]
            return _build_diff_node(
                own["hash"], lit(change), own["first_line"], size(hashes)
            ).withField("children", hashes)

        return transform(tree["sections"], node)

    def paragraphs(section: Column) -> Column:
        first = section["first_line"]
        change = section["change"]
        return transform(
            section["children"],
            lambda own, step: _build_diff_node(own, change, first + step, lit(1)),
        )

    def places(nodes: Column) -> Column:
        fields = ("first_line", "n_lines", "change")
        return sort_array(
            transform(
                nodes, lambda own: struct(*(own[name].alias(name) for name in fields))
            )
        )

    def descend(differing: Column) -> Column:
        below = _cancel_matching_nodes(flatten(transform(differing, paragraphs)))
        return struct(
            places(differing).alias("sections"), places(below).alias("paragraphs")
        )

    both = concat(sections(before, "removed"), sections(after, "added"))
    return let(
        _cancel_matching_nodes(
            when(before["root"] != after["root"], both).otherwise(array())
        ),
        descend,
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two fingerprinted versions of a corpus by ``doc_id``, descending only into branches that differ.

    Needs the trees, not the texts. The result has a row for every node that one version has and the other lacks:
    ``doc_id``, ``level`` (document, section or paragraph), ``change`` (removed or added), and the node's
    ``first_line`` and ``n_lines`` in its own version. Equal documents give no row. Text that was only moved gives
    rows for the nodes above it. Of equal nodes, the last are taken for the surplus ones. Rows without an id
    are ignored, repeated rows count once, and different texts under one id are compared as a whole.
    """
    versions = [
        docs.filter("doc_id IS NOT NULL").select(
            "doc_id", lit(change).alias("change"), "tree.root", "tree.sections"
        )
        for docs, change in ((before, "removed"), (after, "added"))
    ]
    roots = versions[0].union(versions[1]).dropDuplicates(["doc_id", "change", "root"])
    documents = _find_unmatched_nodes(
        roots.selectExpr(
            "*",
            "root AS hash",
            "0 AS first_line",
            "size(flatten(sections.paragraphs)) AS n_lines",
        )
    )
    sections = _find_unmatched_nodes(
        documents.select("doc_id", "change", inline("sections")).withColumn(
            "n_lines", size("paragraphs")
        )
    )
    paragraphs = _find_unmatched_nodes(
        sections.select(
            "doc_id",
            "change",
            "first_line",
            posexplode("paragraphs.hash").alias("step", "hash"),
        )
        .withColumn("first_line", col("first_line") + col("step"))
        .withColumn("n_lines", lit(1))
    )
    top, middle, bottom = (
        nodes.select(
            "doc_id", lit(level).alias("level"), "change", "first_line", "n_lines"
        )
        for level, nodes in (
            ("document", documents),
            ("section", sections),
            ("paragraph", paragraphs),
        )
    )
    return top.union(middle).union(bottom)


def _build_diff_node(
    digest: Column, change: Column, first_line: Column, n_lines: Column
) -> Column:
    fields = {
        "hash": digest,
        "change": change,
        "first_line": first_line,
        "n_lines": n_lines,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _cancel_matching_nodes(nodes: Column) -> Column:
    """The nodes that are left when equal ones of the two trees are paired off. Sorting makes them neighbours."""

    def unpaired(equal: Column) -> Column:
        n_removed = size(array_remove(equal["change"], "added"))
        n_added = size(equal) - n_removed
        n_before = when(n_added > n_removed, n_removed).otherwise(2 * n_added)
        return F.slice(equal, n_before + 1, F.abs(n_added - n_removed))

    def by_runs(ordered: Column) -> Column:
        def end_after(own: Column, i: Column) -> Column:
            return when(~get(ordered, i + 1)["hash"].eqNullSafe(own["hash"]), i + 1)

        def run(start: Column, end: Column) -> Column:
            return let(F.slice(ordered, start + 1, end - start), unpaired)

        return let(
            F.filter(transform(ordered, end_after), lambda end: end.isNotNull()),
            lambda ends: transform(
                ends, lambda end, i: run(coalesce(get(ends, i - 1), lit(0)), end)
            ),
        )

    return flatten(let(sort_array(nodes), by_runs))


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """The nodes that are left when equal ones of a document's two versions are paired off."""
    equal = Window.partitionBy("doc_id", "hash")
    own = Window.partitionBy("doc_id", "hash", "change")
    opposite = count("*").over(equal) - count("*").over(own)
    return nodes.withColumn(
        "surplus", row_number().over(own.orderBy("first_line")) > opposite
    ).filter("surplus")


def _build_paragraph_node(line: Column) -> Column:
    sentences = regexp_extract_all(line, lit(_SENTENCE_PATTERN), 0)
    leaves = transform(
        sentences,
        lambda sentence: concat(sha2(sentence, 256), length(sentence).cast("string")),
    )
    return let(
        leaves,
        lambda own: struct(
            _parent_hash("paragraph", own).alias("hash"), own.alias("sentences")
        ),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def end_after(paragraph: Column, line: Column) -> Column:
        closes = (size(paragraph["sentences"]) == 0) | (
            paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD
        )
        return when(closes | (line == size(paragraphs) - 1), line + 1)

    def section(first: Column, end: Column) -> Column:
        return let(
            F.slice(paragraphs, first + 1, end - first),
            lambda own: struct(
                _parent_hash("section", own["hash"]).alias("hash"),
                first.alias("first_line"),
                own.alias("paragraphs"),
            ),
        )

    return let(
        F.filter(transform(paragraphs, end_after), lambda end: end.isNotNull()),
        lambda ends: transform(
            ends, lambda end, i: section(coalesce(get(ends, i - 1), lit(0)), end)
        ),
    )


def _parent_hash(level: str, children: Column) -> Column:
    return sha2(concat_ws(" ", lit(level), children), 256)
