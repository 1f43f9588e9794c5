"""Generalized suffix automaton (Blumer et al., 1985) for finding repeated substrings in passages."""

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Accepts every word-level substring of the indexed passages, with at most two states per word.

    Each state represents the substrings that share a set of end positions (an endpos class), the
    longest of which has ``length`` words. Its suffix ``link`` points to the state of their longest
    suffix that ends at more positions.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[Hashable], int]]):
        """Build the automaton from (words, occurrence count) pairs."""
        self._edges: list[dict[Hashable, int]] = [{}]
        self._link, self._length = [-1], [0]
        repeated_states = set()
        for words, count in passages:
            repeated_states.update(self._add(words, count))
        # Suffix link targets always repeat: their endpos set strictly contains the linking state's.
        repeated_states.update(self._link, [0])
        self._longest_repeat = [
            self._length[state if state in repeated_states else link]
            for state, link in enumerate(self._link)
        ]

    def _add(self, words: Sequence[Hashable], count: int) -> list[int]:
        """Add a passage and return the states of its prefixes that occur more than once."""
        edges = self._edges
        link = self._link
        length = self._length
        last, repeated_states = 0, []
        for word in words:
            if word in edges[last]:
                last = self._follow(last, word)
                repeated_states.append(last)
                continue
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            length.append(length[state] + 1)
            while state >= 0 and edges[state].setdefault(word, last) == last:
                state = link[state]
            if state >= 0:
                link[last] = self._follow(state, word)
            if count > 1:
                repeated_states.append(last)
        return repeated_states

    def _follow(self, state: int, word: Hashable) -> int:
        """Follow the transition on ``word``, cloning the target unless it is exactly one word longer."""
        edges = self._edges
        link = self._link
        length = self._length
        target = edges[state][word]
        if length[target] == length[state] + 1:
            return target
        clone = len(edges)
        edges.append(edges[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        link[target] = clone
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = link[state]
        return clone

    def repeated_spans(self, words: Iterable[Hashable], min_length: int) -> list[int]:
        """Return the maximal spans covered by repeated substrings of at least ``min_length`` words.

        A substring is repeated if it occurs at least twice in the indexed passages. A single pass
        over ``words`` computes the matching statistics: the length of the longest repeated substring
        ending at each word. Spans are returned as a flat list: [start, stop, start, stop, ...].
        """
        edges = self._edges
        link = self._link
        length = self._length
        longest_repeat = self._longest_repeat
        spans: list[int] = []
        state = match_length = 0
        for stop, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = link[state]
                match_length = length[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            if match_length >= min_length and longest_repeat[state] >= min_length:
                start = stop - min(match_length, longest_repeat[state])
                if spans and start <= spans[-1]:
                    spans[-1] = stop
                else:
                    spans += start, stop
        return spans
