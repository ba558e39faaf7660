"""An exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, LES3, 2021).

1. Collapse documents with identical shingle sets into one member, and put similar members into groups of bounded size.
2. Store each group with the union of its tokens.
3. Generate candidate group pairs by prefix filtering: matching sets must share one of their rarest tokens.
4. Prune candidates before verifying them: a query's overlap with a group's union is an upper bound for every member.

Matching pairs stay local to the task, which emits only a link count and one edge per member.

Deduplication does not need link counts, so it first connects each large cluster of near duplicates with about one
comparison per group. Its members are not compared again, making the cost linear rather than quadratic in cluster size.
"""

from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    first,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cartwheel.functions.columns import nulls_last
from cartwheel.llm.batches import flat_map_rows
from cartwheel.llm.components import connected_components
from cartwheel.llm.corpus import to_keyed_rows
from cartwheel.llm.group_pairs import (
    group_id,
    meeting_pairs,
    spanning_pairs,
    repartition_pairs,
    unrelated_pairs,
)
from cartwheel.llm.shingle_sets import build_shingle_sets
from cartwheel.llm.token_groups import (
    TokenGroup,
    least_overlap,
    least_overlap_with_larger,
    find_component_roots,
)
from cartwheel.operators.joins import (
    BROADCAST_BYTES,
    lookup_join,
    estimate_size_in_bytes,
)
from cartwheel.session import materialize

# An anchor is hot if its sets fill more groups than this. Below that, direct comparison is faster than pre-clustering.
LARGE_FAMILY_GROUPS = 8

_CONTENT_TYPE = "struct<set_ids array<binary>, copies array<bigint>, sizes array<bigint>, tokens binary, holders binary>"
_GROUP_KEY_SCHEMA = "anchor bigint, part bigint, family bigint"
_GROUP_SCHEMA = f"{_GROUP_KEY_SCHEMA}, members int, content {_CONTENT_TYPE}, probing array<bigint>, indexed array<bigint>"
_PairingFn = Callable[[DataFrame], DataFrame]
_ReportFn = Callable[..., Iterator[tuple]]


class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle is a single shingle; a
    null text or one without words matches nothing. Shingles are compared by 64-bit hash. Every row is a separate
    document, even if its id is null or duplicated. Only the ``doc_id`` and ``text`` columns are read.

    A task holds either a cell of about ``cell_bytes`` of text, or two groups of about ``group_tokens`` tokens and at
    most about ``group_members`` members. These three tuning parameters do not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        percent: int = 80,
        cell_bytes: int = 8 * 2**20,
        group_tokens: int = 2**19,
        group_members: int = 1024,
    ):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent."
            )
        self._docs, self._percent = docs, percent
        self._rows = build_shingle_sets(docs, shingle_words, percent, cell_bytes)
        candidate_rows = self._rows.filter(col("anchor").isNotNull() | col("copied"))
        self._sets = materialize(
            candidate_rows.select("set_id", "size", "anchor", "document.*")
            .groupBy("set_id", "size", "anchor")
            .agg(
                F.count("*").alias("copies"),
                F.min(nulls_last("doc_id", "text_hash")).alias("first"),
            )
        ).withColumn("family", lit(None).cast("bigint"))
        # A set without an anchor matches only its exact duplicates, so it is not assigned to a group.
        self._anchored = self._sets.filter(col("anchor").isNotNull())
        weight = greatest(col("size") / group_tokens, lit(1 / group_members))
        self._room = ceil(F.sum(weight)).alias("parts"), F.count("*").alias("sets")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``representative_id`` and ``n_links`` for each row.

        ``component_id`` is the smallest id in the connected component, and ``representative_id`` the smallest with the
        same set. Both include the row's own id and ignore nulls. ``n_links`` counts the other rows linked to the row.
        """
        edges = self._edges(self._groups, meeting_pairs)
        link_counts = edges.groupBy(col("left").alias("set_id")).agg(
            F.sum("links").alias("links")
        )
        assignments = _with_representatives(
            self._sets.join(link_counts, "set_id", "left"), edges
        )
        return lookup_join(
            self._rows, assignments, ["set_id"], "left", matches="copies"
        ).select(
            "document.doc_id",
            col("size").alias("n_shingles"),
            coalesce("leader.doc_id", "document.doc_id").alias("component_id"),
            coalesce("first.doc_id", "document.doc_id").alias("representative_id"),
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        )

    def pairs(self) -> DataFrame:
        """Return each link between distinct sets once: representatives ``left_id``, ``right_id``, and ``jaccard``."""
        pairs = self._open(
            self._groups,
            meeting_pairs,
            _iter_linked_pairs,
            "left binary, right binary, jaccard double",
        )
        for side in ("left", "right"):
            id_lookup = self._sets.select(
                col("set_id").alias(side), col("first.doc_id").alias(f"{side}_id")
            )
            pairs = lookup_join(pairs, id_lookup, [side])
        ids = array_sort(array("left_id", "right_id"))
        return pairs.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard"
        )

    def deduplicated(self) -> DataFrame:
        """Return the input row with the smallest id in each component. All rows without words are kept."""
        assignments = _with_representatives(self._sets, self._connecting_edges())
        rows = lookup_join(
            self._rows.select("set_id", "document"),
            assignments,
            ["set_id"],
            matches="copies",
        )
        is_canonical = col("document") == struct("leader.doc_id", "leader.text_hash")
        doc_counts = rows.groupBy("document", is_canonical.alias("stays")).count()
        duplicates = materialize(doc_counts.filter(~col("stays") | (col("count") > 1)))
        flagged = lookup_join(
            to_keyed_rows(self._docs), duplicates, ["document"], "left", matches="count"
        )
        if duplicates.filter("stays").isEmpty():
            return flagged.filter(col("stays").isNull()).select("row.*")
        if estimate_size_in_bytes(duplicates) > BROADCAST_BYTES:
            # This join shuffles the text. Materialize it so the two branches below do not each repeat the shuffle.
            flagged = materialize(flagged)
        canonical_rows = materialize(
            flagged.filter("stays").dropDuplicates(["document"])
        )
        return (
            flagged.filter(col("stays").isNull()).union(canonical_rows).select("row.*")
        )

    @cached_property
    def _splits(self) -> DataFrame:
        return self._overfull(self._anchored, "anchor")

    @cached_property
    def _groups(self) -> DataFrame:
        return self._stored_groups(self._anchored, self._splits, self._rows)

    def _overfull(self, sets: DataFrame, key: str) -> DataFrame:
        """Return the keys whose ``sets`` exceed one group's capacity, with the number of ``parts`` each needs."""
        return materialize(sets.groupBy(key).agg(*self._room).filter(col("parts") > 1))

    def _stored_groups(
        self, sets: DataFrame, splits: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Materialize one group per anchor, or several for the anchors in ``splits``. Tokens come from ``rows``."""
        with_parts = lookup_join(sets, splits, ["anchor"], "left", matches="sets")
        part = pmod(xxhash64("set_id"), coalesce("parts", lit(1))).alias("part")
        tokens = (
            rows.filter(col("shared").isNotNull())
            .groupBy("set_id")
            .agg(first("shared").alias("shared"))
        )
        members = sort_array(collect_list(struct("set_id", "copies", "size", "shared")))
        groups = (
            with_parts.join(tokens, "set_id")
            .groupBy("anchor", part, "family")
            .agg(members.alias("members"))
        )
        return materialize(
            flat_map_rows(
                groups,
                partial(_build_group, self._percent),
                _GROUP_SCHEMA,
                batch_rows=32,
            )
        )

    def _open(
        self,
        groups: DataFrame,
        pairing_fn: _PairingFn,
        report_fn: _ReportFn,
        schema: str,
    ) -> DataFrame:
        """Apply ``report_fn`` to each group without a family and to each group pair from ``pairing_fn``."""
        inter_group = (
            repartition_pairs(pairing_fn(groups))
            .join(
                groups.select(
                    group_id().alias("left"), col("content").alias("queries")
                ),
                "left",
            )
            .join(
                groups.select(
                    group_id().alias("right"), col("content").alias("targets")
                ),
                "right",
            )
            .select("queries", "targets")
        )
        unclustered = groups.filter((col("members") > 1) & col("family").isNull())
        intra_group = unclustered.select("content", lit(None).cast(_CONTENT_TYPE))
        return materialize(
            flat_map_rows(
                inter_group.union(intra_group),
                partial(report_fn, self._percent),
                schema,
            )
        )

    def _edges(self, groups: DataFrame, pairing_fn: _PairingFn) -> DataFrame:
        return self._open(
            groups,
            pairing_fn,
            _summarize_links,
            "left binary, right binary, links bigint",
        )

    def _connecting_edges(self) -> DataFrame:
        """Return a reduced edge list with the same connected components as the full similarity graph.

        The sets of hot anchors are pre-clustered with a few comparisons, and each cluster larger than one group gets a
        ``family`` id. Sets are then regrouped by anchor and family, and comparisons within a family are skipped.
        """
        hot_anchors = self._splits.filter(col("parts") > LARGE_FAMILY_GROUPS).select(
            "anchor", "sets"
        )
        if hot_anchors.isEmpty():
            return self._edges(self._groups, meeting_pairs)
        sets, rows = (
            lookup_join(df, hot_anchors, ["anchor"], matches="sets")
            for df in (self._anchored, self._rows)
        )
        hot_groups = self._stored_groups(sets.drop("sets"), self._splits, rows)
        labels = connected_components(self._edges(hot_groups, spanning_pairs))
        labelled = materialize(
            self._anchored.join(
                labels.withColumnRenamed("node", "set_id"), "set_id", "left"
            )
        )
        family = when(col("parts").isNotNull(), xxhash64("label"))
        rekeyed = materialize(
            lookup_join(
                labelled,
                self._overfull(labelled, "label"),
                ["label"],
                "left",
                matches="sets",
            )
            .withColumns({"family": family, "anchor": xxhash64("anchor", family)})
            .select(self._sets.columns)
        )
        groups = self._stored_groups(
            rekeyed, self._overfull(rekeyed, "anchor"), self._rows
        )
        return (
            self._edges(groups, unrelated_pairs)
            .select("left", "right")
            .union(labels.select("node", "label"))
        )


def _with_representatives(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` column holding the first document of each set's connected component."""
    labels = connected_components(edges).withColumnRenamed("node", "set_id")
    labelled = sets.drop("size", "anchor", "family").join(labels, "set_id", "left")
    sets = materialize(labelled.withColumn("label", coalesce("label", "set_id")))
    leaders = materialize(
        sets.groupBy("label").agg(
            F.min("first").alias("leader"), F.count("*").alias("sets")
        )
    )
    return materialize(
        lookup_join(sets, leaders, ["label"], matches="sets").drop("label", "sets")
    )


def _build_group(
    percent: int, anchor: int, part: int, family: int | None, members: list[dict]
) -> Iterator[tuple]:
    """Yield a group row with its serialized content and its prefix-filter tokens.

    If two sets match, the ``indexed`` tokens of the smaller must intersect the ``probing`` tokens of the larger.
    """
    set_ids, copies, sizes, token_buffers = zip(
        *(member.values() for member in members)
    )
    rarest_first = [np.frombuffer(tokens, np.int64) for tokens in token_buffers]
    group = TokenGroup.of(sizes, rarest_first)

    def get_prefix(min_overlap_fn: Callable[[int, int], int]) -> np.ndarray:
        slack = [
            len(tokens) - min_overlap_fn(size, percent)
            for tokens, size in zip(rarest_first, sizes)
        ]
        return np.unique(
            np.concatenate(
                [
                    tokens[: max(0, count + 1)]
                    for tokens, count in zip(rarest_first, slack)
                ]
            )
        )

    content = (set_ids, copies, sizes, group.tokens.tobytes(), group.holders.tobytes())
    yield anchor, part, family, len(members), content, get_prefix(
        least_overlap
    ), get_prefix(least_overlap_with_larger)


def _find_links(
    percent: int, queries: dict, targets: dict | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each matching pair once, with targets indexed after queries. Without targets, self-join the queries."""
    left, right, jaccard = TokenGroup.load(queries).links_to(
        TokenGroup.load(targets or queries), percent
    )
    if targets:
        return left, right + len(queries["sizes"]), jaccard
    return left[left < right], right[left < right], jaccard[left < right]


def _concat_field(name: str, queries: dict, targets: dict | None) -> list:
    return queries[name] + (targets[name] if targets else [])


def _iter_linked_pairs(
    percent: int, queries: dict, targets: dict | None
) -> Iterator[tuple]:
    set_ids = _concat_field("set_ids", queries, targets)
    for left, right, jaccard in zip(*_find_links(percent, queries, targets)):
        yield set_ids[left], set_ids[right], jaccard


def _summarize_links(
    percent: int, queries: dict, targets: dict | None
) -> Iterator[tuple]:
    """Yield each linked member with the root of its local component and the number of documents it links to."""
    left, right, _ = _find_links(percent, queries, targets)
    set_ids = _concat_field("set_ids", queries, targets)
    copies = np.array(_concat_field("copies", queries, targets))
    link_counts = np.bincount(left, copies[right], len(set_ids)) + np.bincount(
        right, copies[left], len(set_ids)
    )
    roots = find_component_roots(left, right, len(set_ids))
    for member in np.flatnonzero(link_counts):
        yield set_ids[member], set_ids[roots[member]], int(link_counts[member])
