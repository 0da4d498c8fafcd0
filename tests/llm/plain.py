"""Naive reference implementations of several corpus operators."""

import hashlib
import re
from collections import defaultdict
from itertools import accumulate

# Maps each high-confidence credential type to its regex and the minimum length of the capture group.
STRONG_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def check_sequence_lengths(rows, capacity):
    """Assert that each sequence's segments are contiguous from 0 and fit ``capacity``; return the sequence lengths."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    sequence_lengths = []
    for segments in map(sorted, sequences.values()):
        *offsets, total_length = accumulate(
            (length for _, length in segments), initial=0
        )
        assert offsets == [offset for offset, _ in segments]
        assert total_length <= capacity
        sequence_lengths.append(total_length)
    return sequence_lengths


def connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node id to its degree and the minimum id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {
        node: (sum(node in edge for edge in edges), min(components[node]))
        for node in ids
    }


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(values):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes, fan_out=2):
    """Return the Merkle root of the digests and each leaf's proof, as ``(before, after)`` sibling hashes per level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf, proof in enumerate(proofs):
            parent, position = divmod(leaf // leaves_per_node, fan_out)
            proof.append(
                (
                    "".join(sibling_groups[parent][:position]),
                    "".join(sibling_groups[parent][position + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256(*siblings) for siblings in sibling_groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def build_manifest(rows, fan_out=2):
    """Return ``(row, leaf, subroot, root, proof)`` for each row of id, source, language, length and text."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], hash_leaf(row))
    ):
        groups[row[2]].append(row)
    sorted_groups = [
        groups[lang]
        for lang in sorted(
            groups, key=lambda lang: (lang is not None, (lang or "").encode())
        )
    ]
    trees = [
        build_merkle_tree([hash_leaf(row) for row in group], fan_out)
        for group in sorted_groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (row, hash_leaf(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            sorted_groups, trees, subroot_proofs, strict=True
        )
        for row, leaf_proof in zip(group, leaf_proofs, strict=True)
    ]
