"""How many tokens every prefix of a text has, without encoding any prefix.

A byte-level BPE tokenizer first splits a text into pieces, then merges bytes inside each piece.
Dynamic programming fills in a piece from left to right: the encoding of a prefix is the encoding
of a shorter prefix plus one last token, and exactly one of the tokens that end there may stand
next to the token before it. Whether two tokens may be neighbours is asked of the tokenizer once
and remembered, as are the counts of each distinct word.

A text's counts are stored as steps, one signed byte per character: by how much the count changes
when the prefix grows by that character. Their running sum answers what a prefix costs and where a
budget runs out.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct words, and pairs of tokens, that a worker remembers: up to about 150 bytes each.
KNOWN_WORDS, KNOWN_PAIRS = 1_000_000, 2_000_000
#: White space as tokenizers see it (the Unicode property), which is less than Python's own \\s.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No piece goes on from other characters into white space, so texts can be cut there.
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
LEADING = re.compile(f"[{SPACE}]*")


class _Neighbours(dict):
    """Whether a token may follow another one; -1 stands for the start of a piece."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenize, self.text = tokenizer.model.tokenize, tokenizer.id_to_token

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= KNOWN_PAIRS:
            self.clear()
        tokens = [t for t in pair if t >= 0]
        found = self[pair] = [t.id for t in self.tokenize("".join(map(self.text, tokens)))] == tokens
        return found


class PrefixCounter(dict):
    """Steps of texts under one tokenizer file; the dictionary holds those of the words seen so far."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.blank = self.split(" ")[0][0]
        self.fits = _Neighbours(tokenizer)
        self.ending = ahocorasick.Automaton()
        for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
            self.ending.add_word(token, (len(token), i))
        self.ending.make_automaton()
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or "(?!)")

    def piece(self, piece: str) -> list[int]:
        """Token counts of all prefixes of one piece but the empty one, given as the tokenizer spells its bytes."""
        count, last, fits = [0] * (len(piece) + 1), [-1] * (len(piece) + 1), self.fits
        for end, (size, token) in self.ending.iter(piece):
            end += 1
            if not count[end] and fits[last[end - size], token]:
                count[end], last[end] = count[end - size] + 1, token
        return count[1:]

    def pieces(self, text: str) -> list[int]:
        """Token counts after each byte of ``text``, which may have several pieces."""
        if text.isascii() and text[1:].isalpha() and text[0] == " ":
            return self.piece(self.blank + text[1:])
        first, *rest = self.split(text)
        count = self.piece(first[0])
        for piece, _ in rest:
            before = count[-1]
            count += [before + c for c in self.piece(piece)]
        return count

    def __missing__(self, word: str) -> bytes:
        count = self.pieces(word)
        if not word.isascii():
            count = _by_character(count, word)
        if word[:2].isspace() and len(word) > 1:
            # At the end of a prefix all white space is one piece; later its last character may join the next word.
            blank = LEADING.match(word)[0]
            count[:len(blank)] = _by_character(self.piece("".join(p for p, _ in self.split(blank))), blank)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        steps = self[word] = array("b", map(sub, count, [0, *count])).tobytes()
        return steps

    def plain(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, WORD.findall(text)))

    def steps(self, text: str) -> bytes:
        """One signed byte per character of ``text``."""
        done, at = [], 0
        for m in self.special.finditer(text):  # plain text up to its last character, which makes it one token
            through = self.plain(text[at:m.end()])[:-1]
            gain = total(self.plain(text[at:m.start()])) + 1 - total(through)
            done += [through, array("b", [gain]).tobytes()]
            at = m.end()
        return b"".join([*done, self.plain(text[at:])])


def _by_character(count: list[int], text: str) -> list[int]:
    """Of counts after each byte of ``text``, those after each character."""
    return [count[end - 1] for end in accumulate(len(c.encode()) for c in text)]


def total(steps: bytes) -> int:
    return int(np.frombuffer(steps, dtype=np.int8).sum(dtype=np.int64))


@lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounter:
    """One counter per Python worker, kept between its tasks."""
    return PrefixCounter(path)


def token_prefixes(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, steps)`` for every row of ``docs (doc_id, text)``.

    ``tokenizer`` is the path of a byte-level BPE file that every worker can open. ``n_tokens`` is the
    count of the whole text, as the tokenizer gives it without adding special tokens; a special token's
    string inside a text counts as that token. A null text is empty, with no tokens and no steps. Rows
    that repeat or lack an id are counted like any other.
    """
    def run(batches):
        counter = _counter(tokenizer)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            steps = [counter.steps(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(t) if t.isascii() else len(t.encode()) for t in texts], pa.int64()),
                 pa.array(map(total, steps), pa.int64()), pa.array(steps, pa.binary())],
                names=["doc_id", "n_bytes", "n_tokens", "steps"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, steps binary")


def tokens_of_prefixes(prefixes: DataFrame, n_chars: str = "n_chars") -> DataFrame:
    """``prefixes`` with ``prefix_tokens``: the token count of each text's first ``n_chars`` characters.

    A prefix longer than its text is the whole text; a negative one is empty; a null one has a null count.
    """
    def run(batches):
        for batch in batches:
            counts = [None if n is None else total(s[:max(n, 0)]) for s, n in zip(batch["steps"].to_pylist(), batch[n_chars].to_pylist())]
            yield batch.append_column("prefix_tokens", pa.array(counts, pa.int64()))
    rest = prefixes.drop("prefix_tokens")
    return rest.mapInArrow(run, rest.withColumn("prefix_tokens", F.lit(0).cast("long")).schema)


def cut_to_budget(prefixes: DataFrame, budget: int) -> DataFrame:
    """``prefixes`` with ``fit_chars`` and ``fit_tokens``: the longest prefix of at most ``budget`` tokens, and its count."""
    def run(batches):
        for batch in batches:
            chars, tokens = [], []
            for steps in batch["steps"].to_pylist():
                count = np.concatenate([[0], np.cumsum(np.frombuffer(steps, dtype=np.int8), dtype=np.int64)])
                chars.append(int(np.flatnonzero(count <= budget)[-1]))
                tokens.append(int(count[chars[-1]]))
            yield batch.append_column("fit_chars", pa.array(chars, pa.int64())).append_column("fit_tokens", pa.array(tokens, pa.int64()))
    if budget < 0:
        raise ValueError("a budget can't be negative")
    rest = prefixes.drop("fit_chars", "fit_tokens")
    return rest.mapInArrow(run, rest.withColumns({c: F.lit(0).cast("long") for c in ("fit_chars", "fit_tokens")}).schema)
