"""Name similarity score used to resolve loosely typed names.

``score(n, c) = 10 * ratio(n, c) + bonus`` where ``n`` is the typed text
lowered and trimmed, ``c`` the lowered choice, ``ratio`` the
Ratcliff-Obershelp ratio of ``difflib.SequenceMatcher`` with ``n`` as the
first sequence (the ratio is not symmetric), and ``bonus`` sums, over the
white-space tokens of ``n`` longer than 2 characters that occur in ``c``,
the token length plus 5 more when ``c`` ends with the token.

No choice has to be compared letter by letter to be ruled out.  An index counts the
letters of every choice; the letters two texts share, in any order, bound their
ratio from above.  Choices are scored from the highest bound down until the bound
falls below the best score found, so the result is that of a full scan.
"""

from __future__ import annotations

import difflib
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The module is self-contained, so its functions travel to the Python
# workers by value: executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BEST = T.ArrayType(T.StructType([
    T.StructField("n", T.StringType()),
    T.StructField("choice", T.StringType()),
    T.StructField("score", T.DoubleType()),
]))
# Letters are counted by code point modulo this; letters that share a count only loosen the bound.
LETTERS = 128


def token_bonus(name: str, choice: str) -> float:
    """Letters of the name's longer tokens found in the choice, plus 5 for each that ends it."""
    found = [t for t in name.split() if len(t) > 2 and t in choice]
    return float(len("".join(found)) + 5 * sum(map(choice.endswith, found)))


def name_score(name: str, choice: str) -> float:
    """Score of one typed name (already lowered and trimmed) against a choice."""
    c = choice.lower()
    return 10.0 * difflib.SequenceMatcher(None, name, c).ratio() + token_bonus(name, c)


def letter_counts(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.bincount(codes % LETTERS, minlength=LETTERS)


class ChoiceIndex:
    """Letter counts of a list of choices; nulls among them are skipped.

    ``scored`` counts the choices that were compared letter by letter so far.
    """

    def __init__(self, choices):
        self.choices = [c for c in choices if c is not None]
        self.lowered = [c.lower() for c in self.choices]
        self.lengths = np.array([len(c) for c in self.lowered], np.int64)
        counts = [letter_counts(c) for c in self.lowered]
        self.counts = np.array(counts, np.int32).reshape(-1, LETTERS).T.copy()
        self.scored = 0

    def bounds(self, name: str) -> np.ndarray:
        """For each choice, a score that ``name_score`` does not exceed."""
        own = letter_counts(name)
        used = np.flatnonzero(own)
        shared = np.minimum(self.counts[used], own[used, None]).sum(axis=0)
        total = self.lengths + len(name)
        ratio = np.where(total > 0, 2.0 * shared / np.maximum(total, 1), 1.0)
        bonus = np.zeros(len(total))
        for token in name.split():
            if len(token) > 2:
                for i in [i for i, c in enumerate(self.lowered) if token in c]:
                    bonus[i] += len(token) + 5 * self.lowered[i].endswith(token)
        return 10.0 * ratio + bonus

    def best(self, name: str) -> tuple[str | None, float]:
        """First choice with the highest score, in the given order."""
        bounds = self.bounds(name)
        place, best = None, -1.0
        for i in np.argsort(-bounds, kind="stable").tolist():
            if bounds[i] < best:
                break
            self.scored += 1
            score = name_score(name, self.choices[i])
            if score > best or (score == best and i < place):
                place, best = i, score
        return (None if place is None else self.choices[place]), best


def best_choice(name: str, choices) -> tuple[str | None, float]:
    """First choice with the highest score, in the given order."""
    return ChoiceIndex(choices).best(name)


@F.pandas_udf(BEST)
def best_in_chunk(blocks: pd.Series, chunks: pd.Series) -> pd.Series:
    """Per row: for each typed name of a block, the best choice of one catalog chunk."""
    def resolve(names, choices) -> list[dict]:
        index = ChoiceIndex(choices)
        return [dict(zip(("n", "choice", "score"), (n, *index.best(n)))) for n in names]

    return pd.Series([resolve(n, c) for n, c in zip(blocks, chunks)], dtype=object)
