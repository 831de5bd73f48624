"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

It starts as one state with a self-loop for every base symbol. Each merge `left + right` then extends it
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024): the merged token gets an arc
to the target of `right` wherever `left` has an arc, and `left` is redirected to a copy of its target state that
has no arc for `right`. All arcs with the same label share a target, so the transition table needs one bit per
state and token. States share the pages of that table copy-on-write.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

NO_TOKEN = -1
PAGE_SHIFT = 9
PAGE_BITS = 1 << PAGE_SHIFT
EMPTY_PAGE, FULL_PAGE = 0, 1

Merge = tuple[int, int, int]


@dataclass(frozen=True)
class LabelTrie:
    """A trie of the arc labels, expanded into base symbols. Trie arc `i` leads to node `i + 1`."""

    arcs: pd.Index
    longest_label: np.ndarray
    shorter_label: np.ndarray
    label_length: np.ndarray

    @classmethod
    def of(cls, expansions: dict[int, tuple[int, ...]], n_tokens: int) -> "LabelTrie":
        arcs, longest = {}, [NO_TOKEN]
        shorter = np.full(n_tokens + 1, NO_TOKEN)
        lengths = np.zeros(n_tokens + 1, np.int64)
        for token, expansion in sorted(
            expansions.items(), key=lambda item: len(item[1])
        ):
            node = 0
            for symbol in expansion:
                parent = node
                node = arcs.setdefault((node << 32) + symbol, len(arcs) + 1)
                if node == len(longest):
                    longest.append(longest[parent])
            shorter[token], longest[node], lengths[token] = (
                longest[node],
                token,
                len(expansion),
            )
        return cls(pd.Index(list(arcs)), np.array(longest), shorter, lengths)

    def longest_at(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest matching label starting at each position. `symbols` must end with `NO_TOKEN`."""
        deepest_nodes = np.zeros(len(symbols), np.int64)
        starts = np.arange(len(symbols))
        nodes = deepest_nodes
        depth = 0
        while len(starts):
            nodes = self.arcs.get_indexer((nodes << 32) + symbols[depth:][starts]) + 1
            found = np.flatnonzero(nodes)
            starts = starts[found]
            nodes = nodes[found]
            depth = depth + 1
            deepest_nodes[starts] = nodes
        return self.longest_label[deepest_nodes]


@dataclass(frozen=True)
class TokenAutomaton:
    """A DFA in which token `t` leads to state `target[t]` from every state whose row has bit `column[t]` set."""

    target: np.ndarray
    column: np.ndarray
    rows: np.ndarray
    pages: np.ndarray
    labels: LabelTrie

    @classmethod
    def compile(
        cls, symbols: Sequence[int], merges: Sequence[Merge], n_tokens: int
    ) -> "TokenAutomaton":
        """Build the automaton from `(left, right, merged)` rules, each of which may use only earlier tokens."""
        # A token's column range covers itself and all later tokens built with it as their left part.
        # Removing a label from a state therefore also removes those that would have inherited its arc.
        widths = [1] * n_tokens
        for left, _, merged in reversed(merges):
            widths[left] += widths[merged]
        starts = [0] * n_tokens
        stops = [0] * n_tokens
        offset = 0
        for symbol in symbols:
            starts[symbol], stops[symbol], offset = (
                offset,
                offset + widths[symbol],
                offset + widths[symbol],
            )

        table = _PagedBitTable(len(merges) + 1, n_tokens)
        target = [0] * n_tokens
        expansions = {symbol: (symbol,) for symbol in symbols}
        for new_state, (left, right, merged) in enumerate(merges, start=1):
            if (
                left in expansions
                and right in expansions
                and table.has(target[left], starts[right])
            ):
                table.copy_without(target[left], new_state, starts[right], stops[right])
                target[merged], target[left] = target[right], new_state
                expansions[merged] = expansions[left] + expansions[right]
            stops[merged] = stops[left]
            starts[merged] = stops[left] = stops[left] - widths[merged]
        # The extra trailing entries are for NO_TOKEN, which precedes a word and so leads to the start state.
        trie = LabelTrie.of(expansions, n_tokens)
        return cls(
            np.array([*target, 0]),
            np.array([*starts, 0]),
            table.rows,
            table.page_bytes(),
            trie,
        )

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Check whether each state has a transition for the corresponding token."""
        columns = self.column[tokens]
        packed_bits = self.pages[
            self.rows[states, columns >> PAGE_SHIFT], (columns & (PAGE_BITS - 1)) >> 3
        ]
        return (packed_bits >> (columns & 7)) & 1 == 1

    def paths(self, symbols: np.ndarray) -> np.ndarray:
        """Tokenize `NO_TOKEN`-terminated words and return the token that ends before each position, if any.

        All words advance in lockstep. Each tries its longest label first and backtracks at a dead end. Any
        prefix has only one path, so no position is entered twice and the runtime is linear in the word length.
        """
        longest = self.labels.longest_at(symbols)
        backpointers = np.full(len(symbols), NO_TOKEN)
        positions = np.flatnonzero(
            (symbols != NO_TOKEN) & (np.roll(symbols, 1) == NO_TOKEN)
        )
        candidates = longest[positions]
        while len(positions):
            previous = backpointers[positions]
            is_dead_end = candidates == NO_TOKEN
            can_advance = self.has_arc(self.target[previous], candidates) & ~is_dead_end
            backpointers[positions[is_dead_end]] = NO_TOKEN
            candidates = np.where(is_dead_end, previous, candidates)
            positions = positions + self.labels.label_length[candidates] * (
                can_advance.view(np.int8) - is_dead_end.view(np.int8)
            )
            backpointers[positions[can_advance]] = candidates[can_advance]
            candidates = np.where(
                can_advance, longest[positions], self.labels.shorter_label[candidates]
            )
            is_active = symbols[positions] != NO_TOKEN
            positions = positions[is_active]
            candidates = candidates[is_active]
        return backpointers


class _PagedBitTable:
    """A bit matrix with copy-on-write pages. All bits are initially set."""

    def __init__(self, n_rows: int, n_columns: int):
        self.rows = np.full((n_rows, n_columns // PAGE_BITS + 1), FULL_PAGE, np.int32)
        self.pages = [0, (1 << PAGE_BITS) - 1]

    def has(self, row: int, column: int) -> bool:
        page, bit = divmod(column, PAGE_BITS)
        return bool(self.pages[self.rows[row, page]] >> bit & 1)

    def copy_without(
        self, source_row: int, target_row: int, start: int, stop: int
    ) -> None:
        first_page = start // PAGE_BITS
        last_page = (stop - 1) // PAGE_BITS
        self.rows[target_row] = self.rows[source_row]
        self.rows[target_row, first_page + 1 : last_page] = EMPTY_PAGE
        for page in {first_page, last_page}:
            low = max(start - page * PAGE_BITS, 0)
            high = min(stop - page * PAGE_BITS, PAGE_BITS)
            self.pages.append(
                self.pages[self.rows[target_row, page]] & ~((1 << high) - (1 << low))
            )
            self.rows[target_row, page] = len(self.pages) - 1

    def page_bytes(self) -> np.ndarray:
        packed = b"".join(
            page.to_bytes(PAGE_BITS // 8, "little") for page in self.pages
        )
        return np.frombuffer(packed, np.uint8).reshape(len(self.pages), -1)
