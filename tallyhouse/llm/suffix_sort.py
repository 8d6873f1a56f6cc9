"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort is fast when suffixes differ early, but rescans long common prefixes at every level. It therefore
stops at a shallow depth, and remaining ties are sorted with a blind trie, which reads each suffix in full only once.
"""

from collections.abc import Sequence
from typing import NamedTuple

SHALLOW_DEPTH = 64

_KEY_BYTES = 16


def deep_shallow_argsort(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> list[int]:
    """Return the indices that sort ``suffixes`` in ascending byte order. The sort is stable."""
    order = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        indices, depth = stack.pop()
        if len(indices) < 2:
            order += indices
        elif depth >= shallow_depth:
            order += _blind_trie_argsort(suffixes, indices)
        else:
            keys = [suffixes[index][depth : depth + _KEY_BYTES] for index in indices]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(indices, keys):
                (equal if key == pivot else less if key < pivot else greater).append(
                    index
                )
            stack += [(greater, depth), (equal, depth + _KEY_BYTES), (less, depth)]
    return order


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix, in bytes."""
    length = min(len(left), len(right))
    return (
        length
        - (
            (
                int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
            ).bit_length()
            + 7
        )
        // 8
    )


class _Branch(NamedTuple):
    """Trie node for suffixes that share ``depth`` bytes, keyed by the next. Leaves list indices of equal suffixes."""

    depth: int
    children: dict[bytes, "_Branch | list[int]"]


def _blind_trie_argsort(suffixes: Sequence[bytes], indices: list[int]) -> list[int]:
    trie = {b"": indices[:1]}
    for index in indices[1:]:
        _insert_into_trie(trie, suffixes, index)
    order, stack = [], [trie[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _Branch):
            stack += [
                node.children[byte] for byte in sorted(node.children, reverse=True)
            ]
        else:
            order += node
    return order


def _insert_into_trie(trie: dict, suffixes: Sequence[bytes], index: int) -> None:
    """Insert a suffix: descend to a leaf using only the branching bytes, then branch at the first mismatch with it."""
    suffix, node = suffixes[index], trie[b""]
    while isinstance(node, _Branch):
        node = node.children.get(suffix[node.depth : node.depth + 1]) or next(
            iter(node.children.values())
        )
    leaf_suffix = suffixes[node[0]]
    if leaf_suffix == suffix:
        node.append(index)
        return

    depth = common_prefix_length(suffix, leaf_suffix)
    siblings = trie
    byte = b""
    while isinstance(node := siblings[byte], _Branch) and node.depth < depth:
        siblings = node.children
        byte = suffix[node.depth : node.depth + 1]
    if not isinstance(node, _Branch) or node.depth > depth:
        node = siblings[byte] = _Branch(depth, {leaf_suffix[depth : depth + 1]: node})
    node.children[suffix[depth : depth + 1]] = [index]
