"""A suffix automaton over words: the smallest automaton that knows every stretch of its reference passages."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """Built word by word in linear time; a passage never continues into the next one."""

    def __init__(self, passages: Iterable[list[bytes]] = ()):
        self.after: list[dict[bytes, int]] = [{}]
        self.shorter, self.longest = [-1], [0]
        for passage in passages:
            self.add(passage)

    def add(self, passage: list[bytes]) -> None:
        """Learn all stretches of a passage."""
        after, shorter, longest = self.after, self.shorter, self.longest
        last = 0
        for word in passage:
            known = after[last].get(word)
            if known is not None and longest[known] == longest[last] + 1:
                last = known
                continue
            if known is None:
                new = len(after)
                after.append({})
                shorter.append(0)
                longest.append(longest[last] + 1)
                state = last
                while state >= 0 and word not in after[state]:
                    after[state][word] = new
                    state = shorter[state]
                shorter[new] = self._split(state, word) if state >= 0 else 0
                last = new
            else:
                last = self._split(last, word)

    def _split(self, state: int, word: bytes) -> int:
        """The state reached by ``word`` that holds nothing longer than the stretches of ``state`` and the word."""
        after, shorter, longest = self.after, self.shorter, self.longest
        reached = after[state][word]
        if longest[reached] == longest[state] + 1:
            return reached
        copy = len(after)
        after.append(after[reached].copy())
        shorter.append(shorter[reached])
        longest.append(longest[state] + 1)
        shorter[reached] = copy
        while state >= 0 and after[state].get(word) == reached:
            after[state][word] = copy
            state = shorter[state]
        return copy

    def matching_statistics(self, words: list[bytes]) -> list[int]:
        """For each word, how long the longest known stretch is that ends with it."""
        after, shorter, longest = self.after, self.shorter, self.longest
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in after[state]:
                state = shorter[state]
                length = longest[state]
            if word in after[state]:
                state = after[state][word]
                length += 1
            found.append(length)
        return found

    def known_spans(self, words: list[bytes], least: int) -> list[tuple[int, int]]:
        """The longest spans (start, end) covered by known stretches of at least ``least`` words."""
        spans: list[tuple[int, int]] = []
        for at, length in enumerate(self.matching_statistics(words), 1):
            if length < least:
                continue
            start = at - length
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, at))
        return spans
