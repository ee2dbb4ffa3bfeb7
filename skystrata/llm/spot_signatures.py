"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), using only built-in Spark functions.

A *spot signature* is a stop word and the chain of content words that follows it. Stop words indicate running prose,
so a page's signatures come from its main content rather than its navigation. A document's fingerprint is its set of
signatures, and documents are compared by the Jaccard similarity of these sets.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skystrata.functions.arrays import let
from skystrata.functions.sql import column_map, comma_separated, aliased_columns, quoted
from skystrata.llm.components import find_connected_components
from skystrata.llm.words import STOP_WORDS
from skystrata.operators.joins import Lookup
from skystrata.runtime.scratch import materialize, staged

_WORD_SEPARATOR_PATTERN = quoted(r"[^\p{L}\p{M}\p{N}]+")
# Prevents rounding errors from pruning a pair that lies exactly on the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Near-duplicate detector using chains of ``chain_length`` content words with a stride of ``spot_distance``.

    Lists and texts in other languages may contain no ``anchors`` and would be indistinguishable, so a content word
    acts as a fallback anchor if the preceding ``max_gap`` words contain none. Documents are near duplicates if their
    Jaccard similarity is at least ``threshold``.
    """

    anchors: Sequence[str] = STOP_WORDS
    chain_length: int = 4
    spot_distance: int = 1
    max_gap: int = 16
    threshold: float = 0.8

    def signatures(self, text_expr: str) -> str:
        """Return SQL for the sorted, distinct 64-bit signatures of a text, ignoring case and punctuation.

        The set is never empty: a text without words uses its own hash as the signature. Null is treated as empty.
        """
        anchor_signatures = (
            f"transform(common, (mark, k) -> {self._signature('~mark', '~mark - k')})"
        )
        is_fallback_anchor = f"place - coalesce(get(content, k - {self.max_gap}), k - {self.max_gap}) = {self.max_gap}"
        fallback_signatures = f"transform(content, (place, k) -> if({is_fallback_anchor}, {self._signature('place', 'k + 1')}, NULL))"
        all_signatures = f"sort_array(array_union({anchor_signatures}, array_compact({fallback_signatures})))"
        return let(
            f"if(size(words) = 0, array(xxhash64(whole)), {all_signatures})",
            whole=f"coalesce({text_expr}, '')",
            words=f"array_remove(split(lower(whole), {_WORD_SEPARATOR_PATTERN}), '')",
            # The index of each word, bitwise-inverted if the word is an anchor.
            marks=f"transform(words, (word, at) -> if(word IN ({comma_separated(map(quoted, self.anchors))}), ~at, at))",
            common="filter(marks, mark -> mark < 0)",
            content="filter(marks, mark -> mark >= 0)",
        )

    def size_partition(self, size_expr: str) -> str:
        """Return SQL for a set's size partition. Near duplicates fall in the same or adjacent partitions."""
        return f"floor(ln({size_expr}) / {_EPSILON - math.log(self.threshold)}D)"

    def are_near(self, left: str, right: str) -> str:
        """Return a SQL predicate for near-duplicate sets, skipping the intersection if their sizes rule out a match."""
        sizes = f"size({left}), size({right})"
        max_similarity = f"least({sizes}) / greatest({sizes})"
        return f"if({max_similarity} < {self.threshold}D, false, {jaccard(left, right)} >= {self.threshold}D)"

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``class_id``, the smallest id in its connected component of near duplicates.

        No matches are missed. Identical signature sets are deduplicated first. Each member of a posting list is then
        compared with the list's leader, which connects a large group of near duplicates in linear time. Only members
        still in different components are compared pairwise. Pages that share a template but have too much unique text
        to be near duplicates are never compared. Rows with a null id add no edges and get a null ``class_id``.

        Null and empty texts share a component, and long texts are not truncated. Duplicate rows are preserved, other
        columns are ignored, and empty input returns no rows.
        """
        signature_sets = staged(
            docs.selectExpr("doc_id", f"{self.signatures('text')} AS signatures")
        )
        signature_sets = signature_sets.selectExpr(
            "*", "unhex(sha2(string(signatures), 256)) AS digest"
        )
        by_digest = signature_sets.where("doc_id IS NOT NULL").groupBy("digest")
        distinct_sets = staged(
            by_digest.agg(
                *aliased_columns(node="min(doc_id)", signatures="first(signatures)")
            )
        )
        postings = materialize(
            _with_leaders(materialize(self._postings(distinct_sets)))
        )
        indexed_nodes = Lookup(postings.select("node").distinct(), ["node"])
        signature_lookup = Lookup(
            indexed_nodes.join(distinct_sets.select("node", "signatures"), "semi"),
            ["node"],
        )

        initial_roots = find_connected_components(
            self._verify(
                postings.selectExpr("node", "leader AS other"), signature_lookup
            )
        )
        cross_component_edges = self._verify(
            _pairs_across_classes(postings, initial_roots), signature_lookup
        )
        root_lookup = Lookup(
            find_connected_components(initial_roots.union(cross_component_edges)),
            ["node"],
        )
        digest_lookup = Lookup(
            root_lookup.join(distinct_sets.select("digest", "node"), "left"), ["digest"]
        )
        class_id_expr = "if(doc_id IS NULL, NULL, coalesce(root, node)) AS class_id"
        return digest_lookup.join(
            signature_sets.select("doc_id", "digest"), "left"
        ).selectExpr("doc_id", class_id_expr)

    def _signature(self, anchor_index: str, next_content_index: str) -> str:
        offsets = (i * self.spot_distance - 1 for i in range(1, self.chain_length + 1))
        chain = comma_separated(
            f"get(words, get(content, {next_content_index} + {offset}))"
            for offset in offsets
        )
        return f"xxhash64(words[{anchor_index}], {chain})"

    def _postings(self, signature_sets: DataFrame) -> DataFrame:
        """Build an inverted index with one ``list`` per signature and size partition, so near duplicates share a list.

        Near duplicates must share one of each set's rarest signatures, so only those are indexed (prefix filtering),
        excluding any that occur in just one set. Each set is indexed in its own size partition and the next.

        If a signature is the rarest one that two sets share, their overlap is limited to the signatures from that one
        onward. This gives an upper bound on the other set's size, stored as the posting's ``reach`` (the positional
        filter of Xiao, Wang, Lin and Yu, 2008).
        """
        entries = signature_sets.selectExpr(
            "node", "size(signatures) AS size", "explode(signatures) AS signature"
        )
        shared_entries = Lookup(
            entries.groupBy("signature").count().where("count > 1"), ["signature"]
        ).join(entries)
        ranked = shared_entries.groupBy("node", "size").agg(
            *aliased_columns(
                shared="sort_array(collect_list(struct(count, signature)))"
            )
        )
        prefix_length = f"greatest(size(shared) - int(ceil(size * {self.threshold - _EPSILON}D)) + 1, 0)"
        prefix_expr = f"posexplode(slice(shared.signature, 1, {prefix_length})) AS (place, signature)"
        prefix_entries = ranked.selectExpr(
            "node", "size", "size(shared) AS n_shared", prefix_expr
        )
        size_bound_expr = f"floor((n_shared - place) * {1 + 1 / (self.threshold - _EPSILON)}D) - size AS reach"
        list_keys = comma_separated(
            f"xxhash64(signature, {self.size_partition('size')} + {offset})"
            for offset in (0, 1)
        )
        return prefix_entries.selectExpr(
            "node", "size", size_bound_expr, f"explode(array({list_keys})) AS list"
        )

    def _verify(self, pairs: DataFrame, signature_lookup: Lookup) -> DataFrame:
        distinct_pairs = (
            pairs.where("node != other")
            .selectExpr("least(node, other)", "greatest(node, other)")
            .distinct()
        )
        with_signatures = signature_lookup.join(
            distinct_pairs.toDF("node", "other")
        ).withColumnRenamed("signatures", "own")
        return (
            signature_lookup.join(with_signatures, on=["other"])
            .where(self.are_near("own", "signatures"))
            .select("node", "other")
        )


def jaccard(left: str, right: str) -> str:
    """Return SQL for the Jaccard similarity of two signature sets, from 0 to 1."""
    return let(
        f"_both / (size({left}) + size({right}) - _both)",
        _both=f"size(array_intersect({left}, {right}))",
    )


def _with_leaders(postings: DataFrame) -> DataFrame:
    """Keep postings that could match an ``is_host`` posting in their list, adding the smallest of those as ``leader``.

    ``is_host`` marks postings whose size is within their own size bound (``reach``). Near duplicates satisfy each
    other's bounds, so the smaller of the two always has this flag.
    """
    flagged = postings.selectExpr("*", "size <= reach AS is_host")
    aggregations = aliased_columns(
        leader="min_by(node, struct(size, node))",
        least_size="min(size)",
        most_reach="max(reach)",
    )
    with_leader = Lookup(
        flagged.where("is_host").groupBy("list").agg(*aggregations), ["list"]
    ).join(flagged)
    return with_leader.where("least_size <= reach AND size <= most_reach").drop(
        "least_size", "most_reach"
    )


def _pairs_across_classes(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Return pairs from the same posting list that satisfy each other's size bounds but are in different components.

    A list's largest component is never self-joined, and at least one side of each pair has ``is_host`` set.
    """
    with_roots = (
        Lookup(roots, ["node"])
        .join(postings, "left")
        .withColumns(column_map(root="coalesce(root, node)"))
    )
    component_sizes = with_roots.groupBy("list", "root").count().groupBy("list")
    multi_component_lists = component_sizes.agg(
        *aliased_columns(
            largest="max_by(root, struct(count, root))", classes="count(*)"
        )
    ).where("classes > 1")
    members = materialize(
        Lookup(multi_component_lists.drop("classes"), ["list"]).join(with_roots)
    )
    other_columns = aliased_columns(
        other="node", other_root="root", other_size="size", other_reach="reach"
    )
    host_join_key = aliased_columns(
        is_host="explode(if(is_host, array(true, false), array(true)))"
    )
    smaller_components = Lookup(
        members.where("root != largest").select("list", *other_columns, *host_join_key),
        ["list", "is_host"],
    )
    within_size_bounds = "size <= other_reach AND other_size <= reach"
    return smaller_components.join(
        members,
        condition=f"{within_size_bounds} AND (root = largest OR root < other_root)",
    )
