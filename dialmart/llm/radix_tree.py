"""An adaptive radix tree over byte strings of fixed-width parts.

Inner nodes hold their children in one of four layouts that grow with their number:
short sorted lists, an index of 256 places into a list, or 256 slots.  A run of bytes
without a branch is kept as one compressed path at the node below it.
"""

from __future__ import annotations

from bisect import bisect_left

#: Children up to which a node stays a small sorted list, a large one, and an index.
SMALL, MEDIUM, INDEXED = 4, 16, 48


class SortedChildren:
    """Up to ``most`` children beside a sorted list of their bytes."""

    __slots__ = ("most", "bytes", "nodes")

    def __init__(self, most: int, items=()):
        self.most = most
        self.bytes = bytearray(b for b, _ in items)
        self.nodes = [n for _, n in items]

    def find(self, byte: int):
        at = bisect_left(self.bytes, byte)
        return self.nodes[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def put(self, byte: int, node) -> "SortedChildren | IndexedChildren":
        """Set a child; returns the layout that holds the children from now on."""
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
            return self
        if len(self.nodes) == self.most:
            larger = SortedChildren(MEDIUM, list(self)) if self.most == SMALL else IndexedChildren(list(self))
            return larger.put(byte, node)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def __iter__(self):
        return zip(self.bytes, self.nodes)


class IndexedChildren:
    """Up to 48 children, found through a table of 256 places."""

    __slots__ = ("places", "nodes")

    def __init__(self, items):
        self.places = bytearray(256)
        self.nodes = []
        for byte, node in items:
            self.put(byte, node)

    def find(self, byte: int):
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node) -> "IndexedChildren | AllChildren":
        place = self.places[byte]
        if place:
            self.nodes[place - 1] = node
            return self
        if len(self.nodes) == INDEXED:
            return AllChildren(self).put(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def __iter__(self):
        return ((byte, self.nodes[place - 1]) for byte, place in enumerate(self.places) if place)


class AllChildren:
    """A slot for each of the 256 bytes."""

    __slots__ = ("nodes",)

    def __init__(self, items):
        self.nodes = [None] * 256
        for byte, node in items:
            self.nodes[byte] = node

    def find(self, byte: int):
        return self.nodes[byte]

    def put(self, byte: int, node) -> "AllChildren":
        self.nodes[byte] = node
        return self

    def __iter__(self):
        return ((byte, node) for byte, node in enumerate(self.nodes) if node is not None)


class Node:
    """``path`` are the bytes from the parent's branch to here; ``ends`` collects the
    values of the keys that end here."""

    __slots__ = ("path", "children", "ends")

    def __init__(self, path: bytes, ends: list | None = None):
        self.path = path
        self.children = SortedChildren(SMALL)
        self.ends = ends if ends is not None else []


def shared_length(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    end = min(len(a), len(b))
    if a[:end] == b[:end]:
        return end
    low, high = 0, end  # a[:low] agrees, a[:high] does not
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


class RadixTree:
    """Maps keys to lists of values."""

    def __init__(self):
        self.root = Node(b"")

    def add(self, key: bytes, value) -> None:
        parent, node, at = None, self.root, 0
        while True:
            rest = key[at:at + len(node.path)]
            shared = shared_length(node.path, rest)
            if shared < len(node.path):  # the key leaves the compressed path: cut it in two
                upper = Node(node.path[:shared])
                byte, node.path = node.path[shared], node.path[shared:]
                upper.children = upper.children.put(byte, node)
                parent.children = parent.children.put(upper.path[0], upper)
                node = upper
            at += shared
            if at == len(key):
                node.ends.append(value)
                return
            child = node.children.find(key[at])
            if child is None:
                node.children = node.children.put(key[at], Node(key[at:], [value]))
                return
            parent, node = node, child
