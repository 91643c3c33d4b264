"""A generalised suffix automaton that finds windows of benchmark items in a token stream."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class WindowAutomaton:
    """Suffix automaton that recognises every token substring of any item (Blumer et al., 1987).

    A state represents the substrings with the same end positions. They are suffixes of one another
    and at most `_longest[state]` long; the suffix link `_link[state]` points to the next shorter
    ones. A window is `window` consecutive tokens of an item, or the whole item if it is shorter.
    Each state contains at most one window.
    """

    def __init__(
        self, items: Sequence[tuple[Hashable, Sequence[int]]], window: int
    ) -> None:
        self._window = window
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for _, tokens in items:
            state = 0
            for token in tokens:
                state = self._extend(state, token)

        self.items_of: dict[int, set] = {}
        for item_id, tokens in items:
            width, state = min(window, len(tokens)), 0
            for prefix_length, token in enumerate(tokens, start=1):
                state = self._moves[state][token]
                while self._longest[self._link[state]] >= width:
                    state = self._link[state]
                if prefix_length >= width:
                    self.items_of.setdefault(state, set()).add(item_id)

        # For each state, the nearest state on its suffix link chain that contains a window, or 0.
        self._nearest = [0] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            has_window = state in self.items_of
            self._nearest[state] = (
                state if has_window else self._nearest[self._link[state]]
            )

    def windows_in(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield the start, exclusive end and `items_of` key of each window occurrence."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        nearest = self._nearest
        state = match_length = 0
        for end, token in enumerate(tokens, start=1):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state].get(token, 0)
            match_length = match_length + 1 if state else 0
            window_state = nearest[state]
            while window_state:
                width = min(max_lengths[window_state], self._window)
                if match_length >= width:
                    yield end - width, end, window_state
                window_state = nearest[suffix_links[window_state]]

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._link) - 1

    def _extend(self, state: int, token: int) -> int:
        """Append a token to the item prefix ending at `state` and return the resulting state."""
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state(self._longest[state] + 1, 0, {})
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor state for `token`, cloning it if it also holds longer substrings."""
        successor = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[successor] == length:
            return successor
        clone = self._add_state(
            length, self._link[successor], dict(self._moves[successor])
        )
        self._link[successor] = clone
        while state >= 0 and self._moves[state].get(token) == successor:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone
