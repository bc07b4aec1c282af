"""Suffix automaton (Blumer et al., 1985) over the word sequences of one shard."""

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """Indexes every word n-gram in the added sequences, with the first document containing it.

    Sequences must be added in ascending order of document key.
    """

    def __init__(self) -> None:
        self.moves: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.owner = [None]
        self.last = 0

    def add(self, words: Iterable[Hashable], doc_key: int) -> None:
        """Add a sequence, terminated by a None sentinel so that matches cannot span sequences."""
        transitions = self.moves
        link = self.link
        length = self.length
        doc_keys = self.owner
        last = self.last
        for word in (*words, None):
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(length[state] + 1)
            doc_keys.append(doc_key)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            if length[target] == length[state] + 1:
                link[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            link.append(link[target])
            length.append(length[state] + 1)
            doc_keys.append(doc_keys[target])
            link[target] = link[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = link[state]
        self.last = last

    def matching_statistics(self, words: Iterable[Hashable], doc_key: int) -> list[int]:
        """Return the longest match length ending at each word, among documents before `doc_key`."""
        transitions = self.moves
        link = self.link
        length = self.length
        doc_keys = self.owner
        statistics, state, match_length = [], 0, 0
        for word in words:
            while (
                not (target := transitions[state].get(word))
                or doc_keys[target] >= doc_key
            ):
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            else:
                state, match_length = target, match_length + 1
            statistics.append(match_length)
        return statistics

    def maximal_matches(
        self, words: Iterable[Hashable], doc_key: int, min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield maximal spans of at least `min_length` words found in documents before `doc_key`."""
        statistics = [*self.matching_statistics(words, doc_key), 0]
        for stop in range(min_length, len(statistics)):
            if min_length <= (match_length := statistics[stop - 1]) >= statistics[stop]:
                yield stop - match_length, stop
