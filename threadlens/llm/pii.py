"""Personal data in documents: exact patterns, and a classifier taught by weak labelers.

Four kinds are found by pattern and always reported: ``email``, ``ip``, ``card`` and ``phone``.
Other number-like and secret-like strings are candidates.  Several labelers vote on each: the
string's shape, a list of telling words around it in several languages, and its context.
None is right every time.  Expectation-maximisation estimates how reliable each one is from
how their votes agree over all documents; the resulting probabilities train a logistic span
classifier, which decides on the candidates and reports them under the kind ``secret``.
Only counts of vote and feature patterns leave the tasks, and there are few of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.graph import with_texts

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+")
_NAMED = re.compile(r"""(?<![^\W\d_])([^\W\d_]++)["']?\s*+[=:]\s*+["']?([^\s"'=:,;]*[^\s"'=:,;.)])""")
SHORTEST = 12
"""Characters of a candidate that no telling word names."""
# Words that stand before private values in the languages at hand.
TELLING = frozenset("""token secret password passwd pwd key apikey api auth bearer credential pin
    passwort kennwort schlüssel clave contraseña secreto mot passe clé jeton konto iban account
    card karte carte tarjeta ssn passport""".split())
_WORD = re.compile(r"[^\W\d_]+")


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    over = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > over and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            over = match.end()
            yield start, over


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind number, start, end)`` of each pattern match, leftmost first within a kind."""
    spans = [(0, *span) for span in _emails(text)] if "@" in text else []
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match.group().split(".")]
        if all(len(part) < 4 and int(part or 0) < 256 for part in parts):
            spans.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum("0" <= letter <= "9" for letter in match.group()) <= 15:
            spans.append((3, *match.span()))
    return spans


def _places(text: str) -> list[tuple[int, int]]:
    """Where long strings with digits stand, and any strings after a telling word and ``=`` or ``:``."""
    places = [match.span() for match in _CANDIDATE.finditer(text) if match.end() - match.start() >= SHORTEST]
    named = [match.span(2) for match in _NAMED.finditer(text) if match[1].lower() in TELLING]
    return sorted(places + [(start, end) for start, end in named if not any(a < end and start < b for a, b in places)])


def _candidates(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """``(start, end, votes, features)`` of strings that may be secrets, outside the given spans.

    Each labeler's vote is a bit of ``votes``; ``features`` describes the string itself.
    """
    for start, end in _places(text):
        if any(a < end and start < b for _, a, b in spans):
            continue
        found = text[start:end]
        digits = sum("0" <= letter <= "9" for letter in found)
        before = text[max(0, start - 40):start]
        votes = (
            digits == len(found) and 13 <= digits <= 19,
            digits < len(found) >= 16 and not found.strip("0123456789abcdefABCDEF"),
            bool(TELLING.intersection(word.lower() for word in _WORD.findall(before)[-3:])),
            before.rstrip(" \"'")[-1:] in ("=", ":"),
            len(set(found)) >= 8,
        )
        features = (min(len(found) // 8, 7), 4 * digits // len(found), len(set(found)) // 4 > 1)
        yield (start, end, sum(vote << at for at, vote in enumerate(votes)),
               features[0] << 4 | features[1] << 1 | features[2])


VOTERS = 5


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[tuple[int, int]] = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            if text:
                seen.update((votes, features) for *_, votes, features in _candidates(text, base_spans(text)))
    yield pa.RecordBatch.from_arrays(
        [pa.array([votes for votes, _ in seen], pa.int32()), pa.array([kind for _, kind in seen], pa.int32()),
         pa.array(list(seen.values()), pa.int64())], names=["votes", "features", "n"])


def private_chances(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that candidates with each row of votes are private.

    Expectation-maximisation, begun from the share of votes in favour, estimates how often each
    labeler votes for private and for harmless strings.
    """
    chance = (votes.mean(axis=1) * 0.8 + 0.1)
    for _ in range(rounds):
        logs = []
        for weight in (n * chance, n * (1 - chance)):
            rate = (weight @ votes + 1) / (weight.sum() + 2)
            logs.append(np.log((weight.sum() + 1) / (n.sum() + 2))
                        + votes @ np.log(rate) + (1 - votes) @ np.log(1 - rate))
        chance = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return chance


class SpanClassifier:
    """A logistic classifier of candidates, taught by the labelers' agreement over all documents."""

    def __init__(self, documents: DataFrame):
        seen = (documents.select("text").mapInArrow(_patterns, "votes int, features int, n long")
                .groupBy("votes", "features").agg(F.sum("n").alias("n")).orderBy("votes", "features").toPandas())
        inputs = self._inputs(seen["votes"].to_numpy(), seen["features"].to_numpy())
        self.weights = np.zeros(inputs.shape[1])
        if len(seen):
            n = seen["n"].to_numpy(float)
            target = private_chances(inputs[:, 1:1 + VOTERS], n)
            for _ in range(25):
                chance = 1 / (1 + np.exp(-np.clip(inputs @ self.weights, -30, 30)))
                slope = inputs.T @ (n * (target - chance)) - self.weights
                curve = (inputs * (n * chance * (1 - chance))[:, None]).T @ inputs + np.eye(len(slope))
                self.weights += np.linalg.solve(curve, slope)

    @staticmethod
    def _inputs(votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        bits = votes[:, None] >> np.arange(VOTERS) & 1
        return np.column_stack([np.ones(len(votes)), bits, (features >> 4) / 7, (features >> 1 & 7) / 4, features & 1])

    def accepts(self, votes: int, features: int) -> bool:
        return bool((self._inputs(np.array([votes]), np.array([features])) @ self.weights)[0] > 0)


def find_private(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``documents``.

    ``spans`` is an array of ``kind, start, end`` in code points, end exclusive, by kind and then
    start.  Null and empty texts have none.  Spans of kind ``secret`` never overlap others.
    """
    classifier = SpanClassifier(with_texts(documents))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known = (*KINDS, SECRET), {}
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                spans = base_spans(text) if text else []
                for start, end, *pattern in _candidates(text, list(spans)) if text else ():
                    key = tuple(pattern)
                    if key not in known:
                        known[key] = classifier.accepts(*key)
                    if known[key]:
                        spans.append((len(KINDS), start, end))
                rows.append([{"kind": names[number], "start": start, "end": end} for number, start, end in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        found, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")
