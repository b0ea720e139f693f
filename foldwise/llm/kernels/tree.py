"""A minimal AVL tree with the operations needed for best-fit bin packing."""

from dataclasses import dataclass


@dataclass(slots=True)
class _Node:
    key: tuple
    left: "_Node | None" = None
    right: "_Node | None" = None
    height: int = 1


class BalancedTree:
    """A sorted collection of tuples. All operations take logarithmic time."""

    def __init__(self):
        self._root = None

    @property
    def height(self) -> int:
        return _height(self._root)

    @property
    def largest(self) -> tuple:
        node = self._root
        while node.right:
            node = node.right
        return node.key

    def add(self, key: tuple) -> None:
        self._root = _insert(self._root, key)

    def pop_ceiling(self, key: tuple) -> tuple | None:
        """Remove and return the smallest tuple greater than or equal to ``key``, or None if there is none."""
        self._root, ceiling = _pop_ceiling(self._root, key)
        return ceiling


def _insert(node: _Node | None, key: tuple) -> _Node:
    if node is None:
        return _Node(key)
    if key < node.key:
        node.left = _insert(node.left, key)
    else:
        node.right = _insert(node.right, key)
    return _rebalance(node)


def _pop_ceiling(node: _Node | None, key: tuple) -> tuple[_Node | None, tuple | None]:
    if node is None:
        return None, None
    if node.key < key:
        node.right, ceiling = _pop_ceiling(node.right, key)
        return _rebalance(node), ceiling
    node.left, ceiling = _pop_ceiling(node.left, key)
    if ceiling is None:
        ceiling = node.key
        if node.right is None:
            return node.left, ceiling
        node.right, node.key = _pop_ceiling(node.right, ())
    return _rebalance(node), ceiling


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _balance_factor(node: _Node) -> int:
    return _height(node.right) - _height(node.left)


def _rebalance(node: _Node) -> _Node:
    if _balance_factor(node) > 1:
        if _balance_factor(node.right) < 0:
            node.right = _rotate_right(node.right)
        return _rotate_left(node)
    if _balance_factor(node) < -1:
        if _balance_factor(node.left) > 0:
            node.left = _rotate_left(node.left)
        return _rotate_right(node)
    return _update_height(node)


def _rotate_left(node: _Node) -> _Node:
    new_root, node.right = node.right, node.right.left
    new_root.left = _update_height(node)
    return _update_height(new_root)


def _rotate_right(node: _Node) -> _Node:
    new_root, node.left = node.left, node.left.right
    new_root.right = _update_height(node)
    return _update_height(new_root)


def _update_height(node: _Node) -> _Node:
    node.height = 1 + max(_height(node.left), _height(node.right))
    return node
