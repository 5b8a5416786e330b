"""A generalised suffix automaton over sequences of word ids (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Container, Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Recognises every word-level substring of the given items, in space linear in their total length.

    A *window* is an n-gram of ``window`` words from an item, or the entire item if it is shorter.
    """

    def __init__(self, items: Iterable[tuple[Hashable, Sequence[int]]], window: int):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self.shortest_window = min(
            (len(words) for _, words in items if len(words) < window), default=window
        )
        self._windows = self._find_windows(items, window)
        self._nearest = self._nearest_marked(self._windows)

    def _new_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._length.append(length)
        return len(self._next) - 1

    def _exactly_after(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self._next[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._new_state(
            self._length[state] + 1, self._link[target], dict(self._next[target])
        )
        self._link[target] = clone
        while state >= _ROOT and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, word: int) -> int:
        if word in self._next[state]:
            return self._exactly_after(state, word)
        new_state = self._new_state(self._length[state] + 1, _ROOT, {})
        while state >= _ROOT and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if state >= _ROOT:
            self._link[new_state] = self._exactly_after(state, word)
        return new_state

    def _nearest_marked(self, marked: Container[int]) -> list[int]:
        """Map each state to the first marked state on its suffix-link path (including itself), or the root if none."""
        nearest = [_ROOT] * len(self._next)
        for state in sorted(range(1, len(nearest)), key=self._length.__getitem__):
            nearest[state] = state if state in marked else nearest[self._link[state]]
        return nearest

    def _find_windows(
        self, items: list[tuple[Hashable, Sequence[int]]], window: int
    ) -> dict[int, tuple[int, set]]:
        """Map each state containing a window to the window's length and item names. A state has at most one window."""
        lengths, links = self._length, self._link
        ngram_states = {
            state
            for state in range(1, len(lengths))
            if lengths[links[state]] < window <= lengths[state]
        }
        nearest_ngram_state = self._nearest_marked(ngram_states)
        windows: dict[int, tuple[int, set]] = {}
        for name, words in items:
            state, length = _ROOT, min(window, len(words))
            for prefix_length, word in enumerate(words, 1):
                state = self._next[state][word]
                if prefix_length >= length:
                    windows.setdefault(
                        nearest_ngram_state[state] or state, (length, set())
                    )[1].add(name)
        return windows

    def long_matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Scan ``words`` for the longest match ending at each position. Every word must occur in some item.

        Yields ``(position, match_length, state)`` wherever the match is long enough to contain a window.
        """
        transitions = self._next
        links = self._link
        lengths = self._length
        min_length = self.shortest_window
        state = match_length = 0
        for position, word in enumerate(words):
            while word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state][word]
            match_length += 1
            if match_length >= min_length:
                yield position, match_length, state

    def windows_ending(self, state: int, match_length: int) -> Iterator[int]:
        """Yield the windows that are suffixes of a match, longest first, as keys for ``window``."""
        state = self._nearest[state]
        while state != _ROOT:
            if self._windows[state][0] <= match_length:
                yield state
            state = self._nearest[self._link[state]]

    def window(self, key: int) -> tuple[int, set]:
        """Return the length of a window and the names of the items that contain it."""
        return self._windows[key]
