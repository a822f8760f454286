"""Build trie nodes from the sorted suffixes of burst-trie containers in a single stack-based pass."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise

import pyarrow as pa

from riskloom.llm.arrays import get_list_offsets
from riskloom.llm.batches import Columns

NODE_COUNTS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)
NODE_COLUMNS = (*NODE_COUNTS, "ends_sha256")
SWEEP_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in NODE_COUNTS),
        "ends_sha256 string",
        "under_head boolean",
    ]
)
ENDS_SCHEMA = "head bigint, depth bigint, ends_sha256 string"

_BATCH_ROWS = 4096

# The two halves of the turn ID, followed by the text length in code points.
Turn = tuple[int, int, int]


class _OpenNode:
    """A trie node that later suffixes may still pass through.

    Closed children are buffered until this node's minimum ``conv_id`` is known.
    """

    def __init__(self, turn: Turn, conv_id: int, depth: int):
        self.turn = turn
        self.conv_id = conv_id
        self.depth = depth
        self.n_convs = self.n_children = self.n_leaves = self.saved_tokens = 0
        self.children: list[_OpenNode] = []
        self.ends: list[int] = []

    def adopt(self, child: "_OpenNode") -> None:
        self.children.append(child)
        self.conv_id = min(self.conv_id, child.conv_id)
        self.n_convs += child.n_convs
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved_tokens += child.saved_tokens

    def close(self) -> list[tuple]:
        """Add this node's own contribution to its totals and return the rows for its children."""
        self.n_convs += len(self.ends)
        self.n_leaves = self.n_leaves or 1
        self.saved_tokens += (self.n_convs - 1) * self.turn[2]
        children, self.children = self.children, []
        return [child.row(self.conv_id, False) for child in children]

    def row(self, parent_conv_id: int, under_head: bool) -> tuple:
        ends_sha256 = hashlib.sha256(",".join(map(str, self.ends)).encode()).hexdigest()
        totals = self.n_convs, self.n_children, self.n_leaves, self.saved_tokens
        return (
            self.conv_id,
            self.depth,
            parent_conv_id,
            *totals,
            ends_sha256,
            under_head,
        )


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Build trie nodes from suffixes, which must be sorted by ``head``, ``depth``, ``turns`` and ``conv_id``."""
    containers = groupby(_iter_suffixes(batches), key=lambda suffix: suffix[0])
    nodes = (
        node
        for key, suffixes in containers
        for node in _iter_container_nodes(*key[:3], suffixes)
    )
    return _to_column_batches(nodes, [*NODE_COLUMNS, "under_head"])


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Compute the SHA-256 of each head's comma-joined IDs.

    The ordered ``(head, depth, ids)`` chunks are hashed incrementally, without buffering.
    """

    def hash_chunks(chunks: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(chunks)[2].encode())
        for _, _, ids in chunks:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    digests = (
        (*key, hash_chunks(chunks))
        for key, chunks in groupby(rows, key=lambda row: row[:2])
    )
    return _to_column_batches(digests, ["head", "depth", "ends_sha256"])


def _iter_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each suffix's container key, conversation ID, turns and whether it continues in another segment."""
    for batch in batches:
        turns = list(
            zip(
                *(
                    field.to_numpy().tolist()
                    for field in batch["turns"].flatten().flatten()
                ),
                strict=True,
            )
        )
        columns = (
            batch.select(["head", "depth", "under_head", "conv_id", "goes_on"])
            .to_pydict()
            .values()
        )
        spans = pairwise(get_list_offsets(batch["turns"]).tolist())
        for (start, end), *key_prefix, conv_id, continues in zip(
            spans, *columns, strict=True
        ):
            yield (*key_prefix, turns[start]), conv_id, turns[start:end], continues


def _iter_container_nodes(
    head: int, depth: int, under_head: bool, suffixes: Iterable[tuple]
) -> Iterator[tuple]:
    stack: list[_OpenNode] = []

    def unwind_stack(target_size: int) -> Iterator[tuple]:
        while len(stack) > target_size:
            node = stack.pop()
            yield from node.close()
            stack[-1].adopt(node)

    for _, conv_id, turns, continues in suffixes:
        prefix_len = 0
        while (
            prefix_len < min(len(stack), len(turns))
            and stack[prefix_len].turn == turns[prefix_len]
        ):
            prefix_len += 1
        yield from unwind_stack(prefix_len)
        stack += (
            _OpenNode(turns[i], conv_id, depth + i + 1)
            for i in range(prefix_len, len(turns))
        )
        if continues:
            # A conversation only continues past its container when it is alone, so the rest is a linear chain.
            stack[-1].n_convs = stack[-1].n_children = 1
        else:
            stack[-1].ends.append(conv_id)
    yield from unwind_stack(1)
    yield from stack[0].close()
    yield stack[0].row(head, under_head)


def _to_column_batches(
    rows: Iterable[tuple], column_names: list[str]
) -> Iterator[Columns]:
    for batch in batched(rows, _BATCH_ROWS):
        yield dict(zip(column_names, zip(*batch, strict=True), strict=True))
