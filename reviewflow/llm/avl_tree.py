"""An AVL tree that supports popping the smallest key at or above a lower bound."""

from __future__ import annotations

from dataclasses import dataclass

Key = tuple[int, int]


@dataclass(slots=True)
class _Node:
    key: Key
    left: _Node | None = None
    right: _Node | None = None
    height: int = 1


class AvlTree:
    """An ordered set with O(log n) operations."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, key: Key) -> None:
        self._root = _add(self._root, key)

    def pop_at_least(self, bound: Key) -> Key | None:
        """Remove and return the smallest key >= ``bound``, or ``None`` if there is none."""
        self._root, key = _pop_at_least(self._root, bound)
        return key


def _add(node: _Node | None, key: Key) -> _Node:
    if node is None:
        return _Node(key)
    if key < node.key:
        node.left = _add(node.left, key)
    else:
        node.right = _add(node.right, key)
    return _rebalance(node)


def _pop_at_least(node: _Node | None, bound: Key) -> tuple[_Node | None, Key | None]:
    if node is None:
        return None, None
    if node.key < bound:
        node.right, popped_key = _pop_at_least(node.right, bound)
        return _rebalance(node), popped_key
    node.left, popped_key = _pop_at_least(node.left, bound)
    if popped_key is None:
        popped_key = node.key
        if node.right is None:
            return node.left, popped_key
        node.right, node.key = _pop_at_least(node.right, popped_key)
    return _rebalance(node), popped_key


def _rebalance(node: _Node) -> _Node:
    balance = _balance_factor(node)
    if balance > 1:
        if _balance_factor(node.left) < 0:
            node.left = _rotate_left(node.left)
        return _rotate_right(node)
    if balance < -1:
        if _balance_factor(node.right) > 0:
            node.right = _rotate_right(node.right)
        return _rotate_left(node)
    return _update_height(node)


def _rotate_left(node: _Node) -> _Node:
    new_root = node.right
    node.right = new_root.left
    new_root.left = _update_height(node)
    return _update_height(new_root)


def _rotate_right(node: _Node) -> _Node:
    new_root = node.left
    node.left = new_root.right
    new_root.right = _update_height(node)
    return _update_height(new_root)


def _update_height(node: _Node) -> _Node:
    node.height = 1 + max(_height(node.left), _height(node.right))
    return node


def _balance_factor(node: _Node) -> int:
    return _height(node.left) - _height(node.right)


def _height(node: _Node | None) -> int:
    return node.height if node else 0
