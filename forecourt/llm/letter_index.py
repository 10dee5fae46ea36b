"""A full-text index over a list of words that finds the words one letter away.

The words are written one after another, with a mark around each, and the suffixes of the reversed
text are sorted. All places where a string occurs are then one interval of ranks, and reading one
more letter to the right narrows the interval by two binary searches. Over reversed words the same
index reads from their end to their start.

Two words that differ by one letter agree on the first or on the last half. So a search reads one
half as it stands, from the mark on, and goes on across the other half allowing one error: at each
letter it tries every change that the interval still holds. No search ever turns round, so the
intervals of the two directions needn't be kept in step.
"""

from __future__ import annotations

import numpy as np

from .suffixes import suffix_order

END, MARK = 0, 1


class LetterIndex:
    """Rank intervals over a text of words; letters are numbers from 2 to ``kinds + 1``."""

    def __init__(self, letters: np.ndarray, first: np.ndarray, kinds: int):
        """``letters`` of all words in a row; ``first``: where each word begins there, and the total at the end."""
        words = len(first) - 1
        text = np.full(len(letters) + words + 1, MARK, dtype=np.uint32)
        text[np.arange(len(letters)) + np.repeat(np.arange(words), np.diff(first)) + 1] = letters
        word = np.cumsum(text == MARK) - 2  # at a mark: the word before it
        text = np.append(text[::-1], END)
        order = suffix_order(text)
        self.n, self.kinds, self.before = len(text), kinds, text[order - 1].astype(np.int64)
        self.word = np.append(word[::-1], 0)[order]
        #: All (letter, rank) pairs in order: the place of one is the rank that reading the letter leads to.
        self.steps = np.sort(self.before * self.n + np.arange(self.n))

    def read(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter; an empty one has ``low == high``."""
        base = letter * self.n
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The letters that may come next: the number of an interval, and a letter.

        Narrow intervals are looked through; wide ones get every letter there is.
        """
        size, width = high - low, self.kinds + 2
        narrow, wide = np.flatnonzero(size <= self.kinds), np.flatnonzero(size > self.kinds)
        row = np.repeat(narrow, size[narrow])
        at = np.arange(len(row)) + np.repeat(low[narrow] - np.cumsum(size[narrow]) + size[narrow], size[narrow])
        seen = np.unique(row * width + self.before[at])
        row, letter = np.divmod(np.concatenate([seen, (wide[:, None] * width + np.arange(width)).ravel()]), width)
        return row[letter > MARK], letter[letter > MARK]


def one_error_after(words: list[str], asked: np.ndarray, exact: np.ndarray) -> np.ndarray:
    """Pairs (asked word, found word), as numbers in ``words``, that differ by one letter inserted, deleted or replaced.

    ``words`` are distinct. Word ``asked[i]`` finds those that start with the same ``exact[i]`` letters.
    """
    size = np.array([len(w) for w in words], dtype=np.int64)
    kinds, letters = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4"), return_inverse=True)
    letters, first = letters.astype(np.int64) + 2, np.append(0, np.cumsum(size))
    index = LetterIndex(letters, first, len(kinds))
    first, size = first[asked], size[asked]
    letters = np.append(letters, MARK)

    low, high = index.read(MARK, np.zeros(len(asked), dtype=np.int64), np.full(len(asked), index.n))
    clean = np.arange(len(asked))  # searches without an error so far
    late = np.zeros((4, 0), dtype=np.int64)  # searches with their error behind them: number, letters read, interval
    found, step = [np.zeros((2, 0), dtype=np.int64)], 0
    while len(clean) or late.shape[1]:
        new = [late]
        free = clean[step >= exact[clean]]
        if len(free):
            row, letter = index.next_letters(low[free], high[free])
            lo, hi = index.read(letter, low[free][row], high[free][row])
            row = free[row]
            new.append(np.stack([row, np.full(len(row), step), lo, hi]))  # the found word has one more letter
            other = (step < size[row]) & (letter != letters[np.minimum(first[row] + step, len(letters) - 1)])
            new.append(np.stack([row, np.full(len(row), step + 1), lo, hi])[:, other])  # another letter
            free = free[step < size[free]]
            new.append(np.stack([free, np.full(len(free), step + 1), low[free], high[free]]))  # one letter less
        clean = clean[step < size[clean]]
        low[clean], high[clean] = index.read(letters[first[clean] + step], low[clean], high[clean])
        clean = clean[low[clean] < high[clean]]

        row, at, lo, hi = np.concatenate(new, axis=1)
        due, end = at == step, (at == step) & (at == size[row])
        letter = np.where(end, MARK, letters[np.minimum(first[row] + at, len(letters) - 1)])[due]
        lo[due], hi[due] = index.read(letter, lo[due], hi[due])
        at[due] += 1
        hit, going = end & (lo < hi), ~end & (lo < hi)
        found.append(np.stack([asked[row[hit]], index.word[lo[hit]]]))
        late = np.stack([row, at, lo, hi])[:, going]
        step += 1
    return np.unique(np.concatenate(found, axis=1), axis=1)
