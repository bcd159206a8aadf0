"""Sorted phrases with their counts as minimal acyclic automata."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

Phrase = tuple[bytes, ...]


class CountTransducer:
    """Reads a phrase word by word and gives its count.

    Phrases with equal endings share states.  A state is whether a phrase ends
    there and its (word, next state) steps in ascending order; next states
    come before it, so the last state is the start.  The rank of a phrase
    among all phrases, summed up on the way, is the place of its count.
    """

    def __init__(self, states: list[tuple[bool, tuple[tuple[bytes, int], ...]]], counts: list[int]):
        self.states = states
        self.counts = counts

    @classmethod
    def of(cls, entries: Iterable[tuple[Phrase, int]]) -> CountTransducer:
        """Built phrase by phrase from distinct ones in ascending order; only the last phrase's states are open."""
        states: list = []
        counts: list[int] = []
        numbers: dict = {}
        last: Phrase = ()
        open_states: list[list] = [[False, []]]

        def close(depth: int) -> None:
            while len(open_states) > depth:
                ends, steps = open_states.pop()
                state = (ends, tuple(steps))
                number = numbers.setdefault(state, len(states))
                if number == len(states):
                    states.append(state)
                if open_states:
                    open_states[-1][1].append((last[len(open_states) - 1], number))

        for phrase, count in entries:
            shared = 0
            while shared < len(last) and last[shared] == phrase[shared]:
                shared += 1
            close(shared + 1)
            open_states.extend([False, []] for _ in phrase[shared:])
            open_states[-1][0] = True
            counts.append(count)
            last = phrase
        close(0)
        return cls(states, counts)

    def __iter__(self) -> Iterator[tuple[Phrase, int]]:
        """All phrases with their counts, in ascending order."""
        counts = iter(self.counts)
        ahead: list[tuple[Phrase, int]] = [((), len(self.states) - 1)]
        while ahead:
            phrase, number = ahead.pop()
            ends, steps = self.states[number]
            if ends:
                yield phrase, next(counts)
            ahead.extend([((*phrase, word), target) for word, target in reversed(steps)])

    def compose(self, wanted: CountTransducer) -> Iterator[tuple[Phrase, int]]:
        """The counts of those phrases that ``wanted`` has as well, by walking both at once."""
        sizes: list[int] = []
        for ends, steps in self.states:
            sizes.append(ends + sum(sizes[target] for _, target in steps))
        ahead: list[tuple[Phrase, int, int, int]] = [((), len(self.states) - 1, len(wanted.states) - 1, 0)]
        while ahead:
            phrase, mine, theirs, rank = ahead.pop()
            ends, steps = self.states[mine]
            asked, asked_steps = wanted.states[theirs]
            if ends and asked:
                yield phrase, self.counts[rank]
            rank += ends
            asked_of = dict(asked_steps)
            for word, target in steps:
                if word in asked_of:
                    ahead.append(((*phrase, word), target, asked_of[word], rank))
                rank += sizes[target]

    def to_bytes(self) -> bytes:
        return pickle.dumps((self.states, self.counts), protocol=5)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountTransducer:
        return cls(*pickle.loads(data))


def summed_union(transducers: Iterable[CountTransducer]) -> Iterator[tuple[Phrase, int]]:
    """All phrases of all ``transducers`` in ascending order, each with the sum of its counts."""
    phrase_of = itemgetter(0)
    # The entries of each are in order already, which makes this a merge.
    for phrase, entries in groupby(sorted(chain.from_iterable(transducers), key=phrase_of), phrase_of):
        yield phrase, sum(count for _, count in entries)
