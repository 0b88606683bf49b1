"""An adaptive radix tree over keys made of fixed-width parts.

Inner nodes hold up to 4, 16, 48 or 256 children, in the layout that fits their
number. Paths without a branch are compressed: a node remembers one key below
it, and the bytes it covers are read from there. The tree branches at any byte;
only depths that are a multiple of the part width are reported.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Node4:
    """Up to 4 children: their first bytes in order, and the children beside them."""

    __slots__ = ("start", "end", "key", "value", "size", "bytes", "below")
    limit = 4

    def __init__(self, start: int, end: int, key: bytes, value=None):
        # The node covers key[start:end]; value belongs to the key that ends here.
        self.start, self.end, self.key, self.value, self.size = start, end, key, value, 0
        self.bytes, self.below = self.empty()

    def empty(self) -> tuple[bytearray, list]:
        return bytearray(), []

    def child(self, byte: int):
        place = self.bytes.find(byte)
        return self.below[place] if place >= 0 else None

    def replace(self, byte: int, node) -> None:
        self.below[self.bytes.find(byte)] = node

    def add(self, byte: int, node) -> None:
        place = bisect_left(self.bytes, byte)
        self.bytes.insert(place, byte)
        self.below.insert(place, node)
        self.size += 1

    def children(self) -> list:
        return self.below


class Node16(Node4):
    """Up to 16 children, kept like 4."""

    __slots__ = ()
    limit = 16


class Node48(Node4):
    """Up to 48 children: each of the 256 bytes has the place of its child, or 0."""

    __slots__ = ()
    limit = 48

    def empty(self) -> tuple[bytearray, list]:
        return bytearray(256), []

    def child(self, byte: int):
        place = self.bytes[byte]
        return self.below[place - 1] if place else None

    def replace(self, byte: int, node) -> None:
        self.below[self.bytes[byte] - 1] = node

    def add(self, byte: int, node) -> None:
        self.below.append(node)
        self.size += 1
        self.bytes[byte] = self.size


class Node256(Node4):
    """Up to 256 children: a slot for each byte."""

    __slots__ = ()
    limit = 256

    def empty(self) -> tuple[bytearray, list]:
        return bytearray(), [None] * 256

    def child(self, byte: int):
        return self.below[byte]

    def replace(self, byte: int, node) -> None:
        self.below[byte] = node

    def add(self, byte: int, node) -> None:
        self.below[byte] = node
        self.size += 1

    def children(self) -> list:
        return [node for node in self.below if node is not None]


LARGER = {Node4: Node16, Node16: Node48, Node48: Node256}


def resized(node: Node4) -> Node4:
    """The same node in the next larger layout."""
    grown = LARGER[type(node)](node.start, node.end, node.key, node.value)
    for below in node.children():
        grown.add(below.key[below.start], below)
    return grown


def shared_length(a: bytes, b: bytes, start: int, end: int) -> int:
    """Where ``a`` and ``b``, equal before ``start``, differ first, ``end`` at most."""
    if a[start:end] == b[start:end]:
        return end
    step = 1 << max(end - start - 1, 1).bit_length()
    while step:
        if start + step <= end and a[start : start + step] == b[start : start + step]:
            start += step
        step >>= 1
    return start


class RadixTree:
    """Keys with a value each. The root covers no byte."""

    def __init__(self):
        self.root = Node4(0, 0, b"")

    def insert(self, key: bytes, value) -> None:
        """Adds a key that isn't in the tree yet."""
        above, node = None, self.root
        while True:
            end = shared_length(node.key, key, node.start, min(node.end, len(key)))
            if end < node.end:  # the key leaves the compressed path: cut it in two
                upper = Node4(node.start, end, node.key)
                above.replace(key[upper.start], upper)
                node.start = end
                upper.add(node.key[end], node)
                node = upper
            if end == len(key):
                node.value = value
                return
            below = node.child(key[end])
            if below is None:
                break
            above, node = node, below
        if node.size == node.limit:
            node = resized(node)
            if above is None:
                self.root = node
            else:
                above.replace(key[node.start], node)
        node.add(key[end], Node4(end, len(key), key, value))

    def path(self, key: bytes) -> list[Node4]:
        """The nodes from the root to a key of the tree."""
        nodes = [self.root]
        while nodes[-1].end < len(key):
            nodes.append(nodes[-1].child(key[nodes[-1].end]))
        return nodes

    def upwards(self) -> Iterator[Node4]:
        """All nodes, each after those below it."""
        waiting = [(self.root, False)]
        while waiting:
            node, ready = waiting.pop()
            if ready:
                yield node
            else:
                waiting.append((node, True))
                waiting.extend((below, False) for below in node.children())
