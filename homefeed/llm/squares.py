"""Find squares (tandem repeats) in a word sequence in a single pass.

A suffix automaton (Blumer et al., 1985) groups the substrings of the current prefix by their end
positions. Its suffix links form a tree in which the path from the latest state to the root covers
all suffixes of that prefix. Each state is coloured with its most recent end position, so appending
a word recolours exactly that path. States of the same colour always form a path, which makes
recolouring the `access` operation of a link-cut tree (Sleator and Tarjan, 1983). It visits
amortised O(log n) segments per word.

If a segment has colour j and its deepest state has length L, the prefix ending at j and the current
prefix share a suffix of L words. If their end positions are at most L apart, a square ends here.
"""

from collections.abc import Hashable, Iterator, Sequence

# The empty-string state. It needs no colour, so it doubles as the forest's null node sentinel.
_ROOT = 0


class ColouredForest:
    """A link-cut forest whose preferred paths each have one colour.

    Each path is stored as a splay tree, with shallower nodes to the left. The splay root holds the
    colour, and its `_up` entry is the path-parent pointer.
    """

    def __init__(self, capacity: int):
        self._up = [_ROOT] * capacity
        self._left = [_ROOT] * capacity
        self._right = [_ROOT] * capacity
        self._colour = [0] * capacity

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert `new_node` between `node` and its parent, with the same colour as `node`."""
        up, left = self._up, self._left
        self._splay(node)
        left_child = left[new_node] = left[node]
        up[new_node], self._colour[new_node] = up[node], self._colour[node]
        up[left_child] = up[node] = new_node
        left[node] = _ROOT

    def access(self, leaf: int, parent: int, colour: int) -> list[tuple[int, int]]:
        """Link a new `leaf` to `parent`, then recolour the leaf and all its ancestors.

        Return the deepest node and previous colour of each recoloured segment.
        """
        up = self._up
        right = self._right
        colours = self._colour
        segments, child, node = [], leaf, parent
        up[leaf] = parent
        while node:
            self._splay(node)
            prev_colour = colours[right[node]] = colours[node]
            segments.append((node, prev_colour))
            right[node] = child
            child, node = node, up[node]
        colours[child] = colour
        return segments

    def _splay(self, node: int) -> None:
        up = self._up
        left = self._left
        right = self._right
        while node == left[parent := up[node]] or node == right[parent]:
            grandparent = up[parent]
            if parent == left[grandparent] or parent == right[grandparent]:
                is_zig_zig = (parent == left[grandparent]) == (node == left[parent])
                self._rotate(parent if is_zig_zig else node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        up = self._up
        left = self._left
        right = self._right
        parent = up[node]
        grandparent = up[node] = up[parent]
        if parent == left[grandparent]:
            left[grandparent] = node
        elif parent == right[grandparent]:
            right[grandparent] = node
        if node == left[parent]:
            inner_child = left[parent] = right[node]
            right[node] = parent
        else:
            inner_child = right[parent] = left[node]
            left[node] = parent
        up[inner_child], up[parent] = parent, node
        self._colour[node] = self._colour[parent]


def find_leading_squares(words: Sequence[Hashable]) -> Iterator[tuple[int, int]]:
    """Yield the (start, period) of the first square in each maximal repetition, exactly once.

    Such a square occurs where the distance between two end positions equals their common suffix
    length. The period is minimal: with a smaller one, the state would be coloured with a more
    recent end position.
    """
    n_words = len(words)
    # State i corresponds to the first i words, and clones are numbered after those. Most states
    # only transition on the next word, so their transition tables are allocated lazily.
    lengths = list(range(n_words + 1))
    suffix_links = [-1] * (n_words + 1)
    transitions: list[dict | None] = [{}, *[None] * n_words]
    forest = ColouredForest(2 * n_words + 1)
    for end, word in enumerate(words, 1):
        state = suffix_links[end - 1] if end > 1 else _ROOT
        while (
            state >= 0 and (target := transitions[state].setdefault(word, end)) == end
        ):
            state = suffix_links[state]
        if state < 0:
            parent = _ROOT
        elif lengths[target] == lengths[state] + 1:
            parent = target
            transitions[target] = transitions[target] or {words[target]: target + 1}
        else:
            parent = len(lengths)
            lengths.append(lengths[state] + 1)
            suffix_links.append(suffix_links[target])
            transitions.append(
                transitions[target].copy()
                if transitions[target]
                else {words[target]: target + 1}
            )
            suffix_links[target] = parent
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = parent
                state = suffix_links[state]
            forest.insert_above(target, parent)
        suffix_links[end] = parent
        for deepest, prev_end in forest.access(end, parent, end):
            if (period := end - prev_end) == lengths[deepest]:
                yield prev_end - period, period
