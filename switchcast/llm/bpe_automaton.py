"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from one state with a self-loop for every base symbol. Each merge ``u v -> w``
adds an arc ``w`` parallel to every path ``u v``, and redirects all arcs ``u`` to a copy of their
target state without the arc ``v``. Each word has exactly one accepting path.

All arcs with the same label share a target state, and most states have arcs for most labels. The
transition table therefore stores each label's target and each state's excluded labels. A merged
label is excluded wherever its left token was excluded at the time of the merge, and labels are
numbered so that each merge excludes one contiguous range.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

# Sentinel that replaces the end-of-word suffix, so that the suffix cannot be mistaken for text.
_WORD_END = "\U0010ffff"


class TokenAutomaton:
    """BPE DFA. ``merges`` must be in rank order, each creating a new token from existing ones."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str = "",
    ) -> None:
        merge_rules = [
            (vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges
        ]
        vocab_size = max(vocabulary.values()) + 1
        merged_tokens = {w for _, _, w in merge_rules}
        subtree_size = [1] * vocab_size
        for u, _, w in reversed(merge_rules):
            subtree_size[u] += subtree_size[w]

        # A token's range covers itself and the tokens that later merges build by extending it.
        self.number = [None] * vocab_size
        range_end = [None] * vocab_size
        next_number = 0
        for token in sorted(set(vocabulary.values()) - merged_tokens):
            self.number[token], range_end[token] = (
                next_number,
                next_number + subtree_size[token],
            )
            next_number += subtree_size[token]

        # A state is stored as the sorted boundaries of its excluded ranges of label numbers.
        self.start = array("H" if vocab_size < 2**16 else "I")
        self.target = [self.start] * vocab_size
        unreachable = set()
        for u, v, w in merge_rules:
            if None in (self.number[u], self.number[v]) or self.number[w] is not None:
                raise ValueError(
                    "every merge must make a new token out of earlier ones"
                )
            state_after_u = self.target[u]
            if unreachable & {u, v} or not self.has_arc(state_after_u, v):
                unreachable.add(w)
            self.target[w] = self.target[v]
            self.target[u] = _exclude_label_range(
                state_after_u, self.number[v], range_end[v]
            )
            self.number[w], range_end[w] = range_end[u] - subtree_size[w], range_end[u]
            range_end[u] = self.number[w]

        self.word_end = _WORD_END if suffix else ""
        self.token_of = {
            label.removesuffix(suffix) + self.word_end * label.endswith(suffix): token
            for label, token in vocabulary.items()
            if token not in unreachable
        }
        # Character trie of the labels. Under the key None, each node stores a linked list of the
        # arcs whose labels are prefixes of that node's string, longest first.
        self.spellings = {None: None}
        for label, token in sorted(self.token_of.items()):
            node = self.spellings
            for character in label:
                node = node.setdefault(character, {None: node[None]})
            node[None] = (
                token,
                len(label),
                self.number[token],
                self.target[token],
                node[None],
            )

    def has_arc(self, state: array, token: int) -> bool:
        return bisect_right(state, self.number[token]) % 2 == 0

    def encode(self, word: str) -> list[int]:
        """Return the token IDs along the accepting path for ``word``.

        Tries the longest match first and backtracks to a shorter one at a dead end. Each prefix has
        only one path, so no position is visited twice and the runtime is linear in the word length.
        """
        word += self.word_end
        token_ids, backtrack_stack = [], []
        state, start, length = self.start, 0, len(word)
        while start < length:
            node, end = self.spellings, start
            while end < length and word[end] in node:
                node = node[word[end]]
                end += 1
            arcs = node[None]
            while True:
                if arcs:
                    token, label_length, label_number, target, arcs = arcs
                    if not bisect_right(state, label_number) & 1:
                        break
                elif backtrack_stack:
                    token_ids.pop()
                    state, start, arcs = backtrack_stack.pop()
                else:
                    raise ValueError(f"the vocabulary cannot spell {word[:40]!r}")
            token_ids.append(token)
            backtrack_stack.append((state, start, arcs))
            state, start = target, start + label_length
        return token_ids


def _exclude_label_range(state: array, low: int, high: int) -> array:
    """Return a copy of ``state`` that also excludes the label numbers in ``[low, high)``."""
    low_index = bisect_left(state, low)
    high_index = bisect_right(state, high)
    bounds = [low] * (low_index % 2 == 0) + [high] * (high_index % 2 == 0)
    return state[:low_index] + array(state.typecode, bounds) + state[high_index:]
