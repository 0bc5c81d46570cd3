"""Compile byte-pair encoding (BPE) merge rules into a deterministic automaton.

A merge ``u v -> uv`` is a two-state gadget: reading ``u`` makes the merge pending, and it is applied if ``v`` comes
next (Cognetta and Okazaki 2025). The gadgets are composed into one automaton in rank order, following Berglund,
Martens and van der Merwe (2024). Starting from a single state with a self-loop for every symbol, each gadget

* adds a copy of the target state of ``u``, in which reading ``v`` applies the merge and produces ``uv``,
* redirects the transitions labelled ``u`` to that copy, and
* points the new transitions labelled ``uv`` to the previous target of ``v``.

Each state therefore encodes all merges left pending by the preceding input, and which of them takes priority.
Encoding needs no rank lookups, priority queue or backtracking, and runs in time linear in the word length.
"""

from collections.abc import Callable, Iterable, Sequence

START_STATE = 0


class MergeAutomaton:
    """Automaton built from ``merges``: (left, right, merged) token ids below ``size``, in ascending rank order.

    Raises:
        ValueError: If a token is produced twice or used before it is produced, so the merges cannot be composed
            in rank order.
    """

    def __init__(self, size: int, merges: Sequence[tuple[int, int, int]]):
        undefined = {merged for _, _, merged in merges}
        self._targets = [START_STATE] * size
        self._widths = [1] * size
        # Each state is stored as (state it was copied from, right token of its merge, merged token).
        self._states = [(START_STATE, -1, -1)]
        for left, right, merged in merges:
            if left in undefined or right in undefined or merged not in undefined:
                raise ValueError(
                    f"The merge of tokens {left} and {right} is out of order or repeats a token"
                )
            undefined.remove(merged)
            self._widths[merged] = self._widths[left] + self._widths[right]
            self._targets[merged] = self._targets[right]
            self._states.append((self._targets[left], right, merged))
            self._targets[left] = len(self._states) - 1

    def firing(self, state: int) -> dict[int, int]:
        """Return a state's merge table, mapping next token to merged token. Other tokens follow their transition."""
        table = {}
        while state != START_STATE:
            state, right, merged = self._states[state]
            table[right] = merged
        return table

    def encoder(self) -> Callable[[Iterable[int]], list[int]]:
        """Return a function that encodes one word's symbols as tokens. Merge tables are built lazily and cached."""
        targets, widths = self._targets, self._widths
        merge_tables: list[dict[int, int] | None] = [{}] + [None] * (
            len(self._states) - 1
        )

        def encode(symbols: Iterable[int]) -> list[int]:
            # For each prefix of the word, track the merge table of the state it reaches and its last token.
            prefix_tables = [merge_tables[START_STATE]]
            last_tokens = []
            for token in symbols:
                while token in (table := prefix_tables[-widths[token]]):
                    token = table[token]
                state = targets[token]
                if merge_tables[state] is None:
                    merge_tables[state] = self.firing(state)
                prefix_tables.append(merge_tables[state])
                last_tokens.append(token)
            tokens, position = [], len(last_tokens) - 1
            while position >= 0:
                tokens.append(last_tokens[position])
                position -= widths[last_tokens[position]]
            return tokens[::-1]

        return encode
