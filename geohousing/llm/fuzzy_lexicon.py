"""A lexicon trie read through a Levenshtein automaton.

The automaton follows all places of the trie that a word can have reached with few edits at
once. Sets of such places become its states; each is worked out when a word first needs it
and kept, so most letters cost one look-up.
"""

from __future__ import annotations

#: edits allowed by length of the term
EDITS = ((9, 2), (5, 1), (0, 0))


def allowed_edits(term: str) -> int:
    return next(edits for length, edits in EDITS if len(term) >= length)


class FuzzyLexicon:
    """Finds the fewest edits between a word and the terms. A word that begins with a term
    (an inflected or compound form) has none; edits otherwise compare whole words, from the first
    letter on."""

    def __init__(self, terms: list[str]):
        self._children: list[dict[str, int]] = [{}]
        self._budget = [-1]  # of the term that ends here
        self._most = [0]  # of all terms below
        for term in terms:
            node, edits = 0, allowed_edits(term)
            self._most[0] = max(self._most[0], edits)
            for letter in term:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._budget.append(-1)
                    self._most.append(0)
                node = self._children[node][letter]
                self._most[node] = max(self._most[node], edits)
            self._budget[node] = edits
        self._numbers: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._next: dict[tuple[int, str], int] = {}
        self._result: list[int | None] = []
        self._begun: list[bool] = []
        self._start = self._number({0: 0})

    def _number(self, places: dict[int, int]) -> int:
        """State of these places (trie node: fewest edits), and of what skipped letters reach."""
        waiting = list(places.items())
        while waiting:
            node, edits = waiting.pop()
            for child in self._children[node].values():
                if edits < self._most[child] and edits + 1 < places.get(child, 9):
                    places[child] = edits + 1
                    waiting.append((child, edits + 1))
        state = frozenset(places.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._result.append(min((e for n, e in state if e <= self._budget[n]), default=None))
            self._begun.append(any(e == 0 and self._budget[n] >= 0 for n, e in state))
        return self._numbers[state]

    def _step(self, state: int, letter: str) -> int:
        places: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self._most[node] and edits < places.get(node, 9):
                places[node] = edits

        for node, edits in self._states[state]:
            reach(node, edits + 1)
            for other, child in self._children[node].items():
                reach(child, edits + (other != letter))
        self._next[state, letter] = number = self._number(places)
        return number

    def edits(self, word: str) -> int | None:
        state, steps = self._start, self._next
        for letter in word:
            key = (state, letter)
            state = steps[key] if key in steps else self._step(state, letter)
            if self._begun[state]:
                return 0
            if not self._states[state]:
                return None
        return self._result[state]
