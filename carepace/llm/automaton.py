"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each phrase."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """Accepts every phrase in the indexed passages, using at most two states per word. State 0 is the initial state.

    Per state, ``edges`` holds the transitions by word, ``depth`` the length of the longest phrase, ``link`` the suffix
    link (to the longest suffix that occurs at more positions), and ``first`` the lowest doc id containing its phrases.
    """

    edges: list[dict[str, int]] = field(default_factory=lambda: [{}])
    depth: list[int] = field(default_factory=lambda: [0])
    link: list[int] = field(default_factory=lambda: [-1])
    first: list[int] = field(default_factory=lambda: [0])

    def add(self, words: Iterable[str], doc_id: int) -> None:
        """Index a passage. Passages must be added in ascending order of ``doc_id``."""
        edges, link, last = self.edges, self.link, 0
        for word in words:
            if word in edges[last]:
                last = self._exact_target(last, word)
                continue
            state = last
            last = self._new_state({}, self.depth[last] + 1, 0, doc_id)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = self._exact_target(state, word)

    def matching_statistics(
        self, words: Iterable[str], before_doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with ids below ``before_doc_id``."""
        edges = self.edges
        depth = self.depth
        link = self.link
        first_doc_ids = self.first
        state = length = 0
        for word in words:
            while (target := edges[state].get(word)) is None or first_doc_ids[
                target
            ] >= before_doc_id:
                if state == 0:
                    break
                state = link[state]
                length = depth[state]
            else:
                state, length = target, length + 1
            yield length

    def maximal_spans(
        self, words: Iterable[str], before_doc_id: int, min_words: int
    ) -> list[list[int]]:
        """Merge overlapping or adjacent matches of at least ``min_words`` words into maximal ``[start, end)`` spans."""
        spans: list[list[int]] = []
        for end, length in enumerate(
            self.matching_statistics(words, before_doc_id), start=1
        ):
            if length < min_words:
                continue
            if spans and end - length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - length, end])
        return spans

    def _exact_target(self, state: int, word: str) -> int:
        """Return the state whose longest phrase is that of ``state`` plus ``word``, cloning a deeper state if needed."""
        target = self.edges[state][word]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._new_state(
            dict(self.edges[target]),
            self.depth[state] + 1,
            self.link[target],
            self.first[target],
        )
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _new_state(
        self, edges: dict[str, int], depth: int, link: int, first_doc_id: int
    ) -> int:
        self.edges.append(edges)
        self.depth.append(depth)
        self.link.append(link)
        self.first.append(first_doc_id)
        return len(self.edges) - 1
