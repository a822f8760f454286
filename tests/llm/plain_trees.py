"""Pure-Python reference implementations of Merkle trees and prefix tries."""

import hashlib
from collections import defaultdict


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(values):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def compute_root_from_proof(node_hash, proof):
    for left_siblings, right_siblings in proof:
        node_hash = sha256(left_siblings + node_hash + right_siblings)
    return node_hash


def _build_merkle_tree(nodes, arity):
    """Return the Merkle root and an inclusion proof for each input node."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions, strict=True):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            sha256("".join(nodes[start : start + arity]))
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def build_merkle_entries(rows, arity=2):
    """Return ``(doc_id, leaf, subroot, root, proof)`` for each ``(doc_id, source, lang, n_chars, text)`` row."""
    by_language = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        by_language[row[2] is not None, (row[2] or "").encode()].append(row)
    groups = [by_language[language] for language in sorted(by_language)]
    subtrees = [
        _build_merkle_tree(list(map(leaf_of, group)), arity) for group in groups
    ]
    root, subroot_proofs = _build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row[0], leaf_of(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]


def build_trie_nodes(conversations):
    """Build the prefix trie of ``{conv_id: [(role, text), ...]}`` and return its nodes as sorted rows."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    subtree_stats = {}
    nodes = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix, ids in sorted(ids_by_prefix.items(), key=lambda item: -len(item[0])):
        saved_chars = (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
        child_stats = [subtree_stats[child] for child in children[prefix]]
        subtree_stats[prefix] = sum(
            leaves for leaves, _ in child_stats
        ) or 1, saved_chars + sum(saved for _, saved in child_stats)
        terminal_hash = sha256(
            ",".join(
                str(conv_id)
                for conv_id in ids
                if len(conversations[conv_id]) == len(prefix)
            )
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                len(child_stats),
                *subtree_stats[prefix],
                terminal_hash,
            )
        )
        children[prefix[:-1]].append(prefix)
    return sorted(nodes)
