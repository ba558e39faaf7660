"""A group in the token-group matrix: the union of its members' tokens and a membership bitmap for each token."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

# Number of token bitmaps unpacked at a time, which bounds memory use when comparing groups.
_TOKEN_BATCH_SIZE = 4096


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Return the minimum overlap a set of ``size`` tokens needs with any set to reach ``percent`` Jaccard similarity."""
    return -(-percent * size // 100)


def least_overlap_with_larger(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Return the minimum overlap needed to reach ``percent`` Jaccard similarity with a set at least as large."""
    return -(-2 * percent * size // (100 + percent))


@dataclass(frozen=True)
class TokenGroup:
    """A group of token sets. ``tokens`` is their sorted union; ``holders[i]`` is a bitmap of members with token ``i``.

    Tokens that occur in only one document of the corpus are omitted. They count toward ``sizes`` but never overlap.
    """

    sizes: np.ndarray
    tokens: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, sizes: Sequence[int], members: Sequence[np.ndarray]) -> Self:
        tokens, inverse_indices = np.unique(
            np.concatenate(members), return_inverse=True
        )
        bitmaps = np.zeros((len(tokens), -(-len(members) // 8)), np.uint8)
        for member_idx, token_indices in enumerate(
            np.split(
                inverse_indices,
                np.cumsum([len(member) for member in members[:-1]], dtype=int),
            )
        ):
            bitmaps[token_indices, member_idx // 8] |= 0x80 >> member_idx % 8
        return cls(np.array(sizes), tokens, bitmaps)

    @classmethod
    def load(cls, row: dict) -> Self:
        """Deserialize a group from a row that stores its arrays as bytes."""
        tokens = np.frombuffer(row["tokens"], np.int64)
        bitmaps = np.frombuffer(row["holders"], np.uint8)
        return cls(np.array(row["sizes"]), tokens, bitmaps.reshape(len(tokens), -1))

    def links_to(
        self, other: Self, percent: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index in this group, index in ``other`` and Jaccard similarity of each pair reaching ``percent``.

        This group's members are the queries. Overlap with the other group's union is an upper bound for each of its
        members, so queries below their minimum overlap are pruned. A matrix product gives exact overlaps for the rest.
        """
        _, self_rows, other_rows = np.intersect1d(
            self.tokens, other.tokens, assume_unique=True, return_indices=True
        )
        upper_bound = sum(bits.sum(axis=0) for bits in self._bits(self_rows))
        queries = np.flatnonzero(upper_bound >= least_overlap(self.sizes, percent))
        overlap = np.zeros((len(queries), len(other.sizes)), np.int64)
        if len(queries):
            for self_bits, other_bits in zip(
                self._bits(self_rows), other._bits(other_rows)
            ):
                overlap += (
                    self_bits[:, queries].T.astype(np.float32)
                    @ other_bits.astype(np.float32)
                ).astype(np.int64)
        union = self.sizes[queries, None] + other.sizes - overlap
        query_idx, member_idx = np.nonzero(100 * overlap >= percent * union)
        return (
            queries[query_idx],
            member_idx,
            overlap[query_idx, member_idx] / union[query_idx, member_idx],
        )

    def _bits(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(rows), _TOKEN_BATCH_SIZE):
            yield np.unpackbits(
                self.holders[rows[start : start + _TOKEN_BATCH_SIZE]],
                axis=1,
                count=len(self.sizes),
            )


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node ID in each node's connected component, given edges from ``left`` to ``right``."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        roots = roots[roots]
    return roots
