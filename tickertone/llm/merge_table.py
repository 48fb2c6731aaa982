"""Vectorised byte-pair encoding (BPE) using greedy tokenisation followed by verification.

A token sequence is the encoding of its text if and only if every token and every adjacent pair is the encoding of
its own text (Berglund and van der Merwe, 2023). A cheap greedy tokenisation can therefore be validated pair by
pair, and the merge rules only need to be applied to words that fail validation.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tickertone.llm.batches import sizes_to_offsets

_NONE = -1
# Vectorised merging is quadratic in word length, so longer words are merged individually using a heap.
_MAX_VECTORIZED_LENGTH = 48


class MergeTable:
    """An array-backed BPE vocabulary. A *symbol* is a single-character base token, not produced by any merge."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        alphabet: str,
        end_of_word: str,
    ):
        self._size = max(vocabulary.values()) + 1
        self._symbols = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for char in alphabet:
            self._symbols[:, ord(char)] = (
                vocabulary[char],
                vocabulary[char + end_of_word],
            )

        merge_rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        lefts, rights, merged = np.array(merge_rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged))
        self._born, self._left, self._right = np.full((3, self._size), _NONE)
        self._born[merged], self._left[merged], self._right[merged] = (
            ranks,
            lefts,
            rights,
        )
        if (self._born[merged] != ranks).any() or (
            np.maximum(self._born[lefts], self._born[rights]) >= ranks
        ).any():
            raise ValueError(
                "each token must be made by one merge, after the merges that make its parts"
            )
        self._pairs = pd.Index(lefts * self._size + rights)
        self._rank_of = dict(zip(self._pairs.tolist(), ranks.tolist()))
        self._made = merged

        token_symbols = {
            symbol: (symbol,) for symbol in np.unique(self._symbols).tolist()
        }
        for left, right, token in merge_rules:
            token_symbols[token] = token_symbols[left] + token_symbols[right]
        # Exclude tokens from the trie if BPE would not produce them from their own text.
        reachable = self._born == _NONE
        for (left, right, token), is_valid in zip(
            merge_rules, self._unmerged_before(lefts, rights, ranks).tolist()
        ):
            reachable[token] = is_valid and reachable[left] and reachable[right]
        self._build_trie(
            {
                token: symbols
                for token, symbols in token_symbols.items()
                if reachable[token]
            }
        )

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        """Return the token ids for each word. Words must be non-empty and use only the vocabulary's alphabet."""
        offsets = sizes_to_offsets([len(word) for word in words])
        is_word_end = np.zeros(offsets[-1], np.intp)
        is_word_end[offsets[1:] - 1] = 1
        symbols = self._symbols[
            is_word_end, np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ]
        word_ids = np.repeat(np.arange(len(words)), np.diff(offsets))

        tokens = self._longest_matches(symbols, offsets, word_ids)
        starts = np.flatnonzero(tokens != _NONE)
        pair_idx = np.flatnonzero(word_ids[starts[:-1]] == word_ids[starts[1:]])
        invalid_pair_idx = pair_idx[
            ~self.compatible(tokens[starts[pair_idx]], tokens[starts[pair_idx + 1]])
        ]

        failed_word_ids = np.unique(word_ids[starts[invalid_pair_idx]])
        is_long = np.diff(offsets)[failed_word_ids] > _MAX_VECTORIZED_LENGTH
        positions = np.flatnonzero(np.isin(word_ids, failed_word_ids[~is_long]))
        tokens[positions] = self._merged_in_step(
            symbols[positions], word_ids[positions]
        )
        for word_slice in (
            slice(*offsets[word_id : word_id + 2])
            for word_id in failed_word_ids[is_long]
        ):
            tokens[word_slice] = self._merged_alone(symbols[word_slice].tolist())
        return pa.ListArray.from_arrays(
            sizes_to_offsets(tokens != _NONE)[offsets],
            tokens[tokens != _NONE].astype(np.int32),
        )

    def compatible(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Return whether each token pair is the BPE encoding of its own concatenated text."""
        inverse, uniques = pd.factorize(lefts * self._size + rights)
        return self._unmerged_before(
            *np.divmod(uniques, self._size), np.full(len(uniques), len(self._made))
        )[inverse]

    def _unmerged_before(
        self, lefts: np.ndarray, rights: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of token pairs whose boundary is not crossed by any merge ranked below the pair's limit.

        Both tokens are decomposed in reverse merge order. At each step, the two subtokens at the boundary must not
        have a merge that precedes the one just undone. For equal ranks, the leftmost merge takes priority.
        """
        is_valid = np.ones(len(lefts), bool)
        pending = np.arange(len(lefts))
        while len(pending):
            ranks = self._pairs.get_indexer(lefts * self._size + rights)
            crosses_boundary = (ranks != _NONE) & (ranks < rank_limits)
            is_valid[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._born[lefts], self._born[rights]) != _NONE
            )
            pending = pending[is_active]
            lefts = lefts[is_active]
            rights = rights[is_active]
            left_is_later = self._born[lefts] > self._born[rights]
            rank_limits = np.where(
                left_is_later, self._born[lefts], self._born[rights] + 1
            )
            lefts = np.where(left_is_later, self._right[lefts], lefts)
            rights = np.where(left_is_later, rights, self._left[rights])
        return is_valid

    def _build_trie(self, token_symbols: Mapping[int, tuple[int, ...]]) -> None:
        """Build the token trie. Node 0 is the root, and edge ``_steps[n - 1]`` leads to node n."""
        edges, token_by_node = {}, {}
        for token, symbols in token_symbols.items():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * self._size + symbol, len(edges) + 1)
            token_by_node[node] = token
        self._steps = pd.Index(list(edges))
        self._token_at = np.array(
            [token_by_node.get(node, _NONE) for node in range(len(edges) + 1)], np.int32
        )

    def _longest_matches(
        self, symbols: np.ndarray, offsets: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Tokenise by greedy longest match, returning the token that starts at each position, or ``_NONE``."""
        word_ends = offsets[1:][word_ids]
        longest_tokens = symbols.copy()
        match_ends = np.arange(1, len(symbols) + 1)
        starts = np.arange(len(symbols))
        nodes = 0
        length = 0
        while len(starts):
            nodes = (
                self._steps.get_indexer(nodes * self._size + symbols[starts + length])
                + 1
            )
            length += 1
            is_token = self._token_at[nodes] != _NONE
            longest_tokens[starts[is_token]] = self._token_at[nodes[is_token]]
            match_ends[starts[is_token]] = starts[is_token] + length
            is_active = (nodes > 0) & (starts + length < word_ends[starts])
            starts = starts[is_active]
            nodes = nodes[is_active]

        tokens = np.full(len(symbols), _NONE)
        starts = offsets[:-1]
        while len(starts):
            tokens[starts] = longest_tokens[starts]
            starts = match_ends[starts[match_ends[starts] < word_ends[starts]]]
        return tokens

    def _merged_in_step(self, tokens: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to a batch of words. Each iteration applies every word's leftmost lowest-rank merge.

        Each merged token is stored at the position of its first symbol.
        """
        positions = np.arange(len(tokens))
        while len(positions):
            active_tokens = tokens[positions]
            active_words = word_ids[positions]
            ranks = self._pairs.get_indexer(
                active_tokens[:-1] * self._size + active_tokens[1:]
            )
            pairs = np.flatnonzero(
                (ranks != _NONE) & (active_words[:-1] == active_words[1:])
            )
            starts = np.flatnonzero(np.diff(active_words[pairs], prepend=-1))
            ranks, best = np.divmod(
                np.minimum.reduceat(ranks[pairs] * len(positions) + pairs, starts),
                len(positions),
            )
            tokens[positions[best]], tokens[positions[best + 1]] = (
                self._made[ranks],
                _NONE,
            )
            positions = positions[
                np.isin(active_words, active_words[best], kind="table")
                & (tokens[positions] != _NONE)
            ]
        return tokens

    def _merged_alone(self, tokens: list[int]) -> list[int]:
        """Apply BPE merges to one long word using a heap, storing each token at the position of its first symbol."""
        vocab_size = self._size
        get_rank = self._rank_of.get
        end = len(tokens)
        ranks = [
            get_rank(left * vocab_size + right) for left, right in pairwise(tokens)
        ] + [None]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = int(self._made[rank]), _NONE
            ranks[pos] = ranks[right_pos] = None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left in prev_pos[pos], pos:
                if left >= 0 and next_pos[left] < end:
                    ranks[left] = rank = get_rank(
                        tokens[left] * vocab_size + tokens[next_pos[left]]
                    )
                    if rank is not None:
                        heapq.heappush(heap, (rank, left))
        return tokens
