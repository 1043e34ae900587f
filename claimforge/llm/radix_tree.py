"""An adaptive radix tree over byte strings.

A node keeps the bytes that all its keys share (path compression) and its
children in a layout that grows with their number: up to 16 in byte order, up
to 48 behind an index of all bytes, or one place for each byte.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any


class Few:
    """Up to 16 children: their bytes in order, and the children beside them."""

    __slots__ = ("bytes", "nodes")
    room = 16

    def __init__(self) -> None:
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def add(self, byte: int, node: Node) -> None:
        at = bisect_left(self.bytes, byte)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.bytes, self.nodes, strict=True)

    def __len__(self) -> int:
        return len(self.nodes)


class Some:
    """Up to 48 children: for each byte, the place of its child in a list (from 1 on)."""

    __slots__ = ("index", "nodes")
    room = 48

    def __init__(self) -> None:
        self.index, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        at = self.index[byte]
        return self.nodes[at - 1] if at else None

    def add(self, byte: int, node: Node) -> None:
        self.nodes.append(node)
        self.index[byte] = len(self.nodes)

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.nodes[at - 1]) for byte, at in enumerate(self.index) if at)

    def __len__(self) -> int:
        return len(self.nodes)


class Full:
    """One place for each byte."""

    __slots__ = ("filled", "nodes")
    room = 256

    def __init__(self) -> None:
        self.nodes: list[Node | None] = [None] * 256
        self.filled = 0

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def add(self, byte: int, node: Node) -> None:
        self.nodes[byte] = node
        self.filled += 1

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node is not None)

    def __len__(self) -> int:
        return self.filled


LARGER = {Few: Some, Some: Full}


class Node:
    """The keys that continue with ``path``; ``key`` and ``value`` belong to the one that ends here, if any does."""

    __slots__ = ("path", "key", "value", "children")

    def __init__(self, path: bytes, key: bytes | None = None, value: Any = None):
        self.path, self.key, self.value, self.children = path, key, value, None

    def add(self, byte: int, node: Node) -> None:
        if self.children is None:
            self.children = Few()
        elif len(self.children) == self.children.room:
            grown = LARGER[type(self.children)]()
            for item in self.children.items():
                grown.add(*item)
            self.children = grown
        self.children.add(byte, node)

    def split(self, at: int) -> None:
        """Let this node end after ``at`` bytes of its path; one child takes over the rest."""
        rest = Node(self.path[at + 1:], self.key, self.value)
        rest.children, byte = self.children, self.path[at]
        self.path, self.key, self.value, self.children = self.path[:at], None, None, None
        self.add(byte, rest)


def insert(root: Node, key: bytes, value: Any) -> None:
    """Add a key that the tree does not hold yet."""
    node, at = root, 0
    while True:
        path = node.path
        if not key.startswith(path, at):
            shared = 0
            while at + shared < len(key) and path[shared] == key[at + shared]:
                shared += 1
            node.split(shared)
            path = node.path
        at += len(path)
        if at == len(key):
            node.key, node.value = key, value
            return
        child = node.children.get(key[at]) if node.children is not None else None
        if child is None:
            node.add(key[at], Node(key[at + 1:], key, value))
            return
        node, at = child, at + 1


def tree(items: Iterator[tuple[bytes, Any]]) -> Node | None:
    """A tree of distinct keys and their values, or None if there are none."""
    root = None
    for key, value in items:
        if root is None:
            root = Node(key, key, value)
        else:
            insert(root, key, value)
    return root
