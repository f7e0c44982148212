"""Toxicity from a learned lexicon that tolerates misspellings.

Terms come from labelled documents: words, and word beginnings, that appear in
toxic documents in many different contexts and hardly in others.  Words of up
to four letters match exactly.  The lexicon is a trie; a Levenshtein automaton
for one or two edits runs over it, and the pairs of trie place and edits form
the states of one automaton that is built as words need it.  Digits and masking
signs between letters belong to the word, so ``id1ot`` is one edit away.

Every different word of the corpus meets the automaton once, in Spark; only
texts that hold a word which matched are read closely.  Each match is scored with the
words around it: a term inside quotation marks counts less than the same term
used directly.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from kirana.llm.bitmaps import is_marked, mark_values
from kirana.llm.steps import written
from kirana.llm.text_arrays import TextBlock, Words, find_words, hash_spans, text_blocks

#: Labelled documents of each class that the lexicon is learned from, at most.
TRAINING_ROWS = 4000
#: Different neighbourhoods in toxic documents that make a word a term.
LEAST_CONTEXTS = 4
#: Toxic against other documents, at least, per term.
LEAST_RATIO = 8.0
#: The terms with most contexts are kept; word beginnings must begin several of them.
MOST_TERMS = 4000
STEM_LETTERS = (4, 5, 6, 7)
LEAST_STEM_WORDS = 4
#: Words on each side that decide whether a term is quoted.
CONTEXT = 8
QUOTED_SHARE = 0.35
BIAS = 1.5
TOXIC_FROM = 0.5
#: Matches that a task remembers.
REMEMBERED = 400_000

_WORD = re.compile(r"[^\W\d_]+(?:[\d*@$#]{1,2}[^\W\d_]+)*")
#: What parts two words for certain; the pieces between hold whole words.
_APART = r"[^\pL\pN*@$#]+"
_OPEN, _CLOSE = "\"“«„‘", "\"”»“’"


def edits_allowed(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class FuzzyLexicon:
    """Trie of terms with a Levenshtein automaton over it.

    :meth:`find` gives (term, edits) of the closest match of a word, or None.
    Terms that end in ``*`` match every word that begins with them, unedited.
    """

    def __init__(self, terms: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.stems: dict[int, str] = {}
        self.budget: list[int] = [0]
        for term in sorted(terms):
            stem = term.endswith("*")
            allowed = 0 if stem else edits_allowed(term)
            node = 0
            self.budget[0] = max(self.budget[0], allowed)
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.budget.append(0)
                node = self.children[node][letter]
                self.budget[node] = max(self.budget[node], allowed)
            (self.stems if stem else self.ends)[node] = term
        self.states: list[dict[int, int]] = []
        self.numbers: dict[tuple[tuple[int, int], ...], int] = {}
        self.moves: list[dict[str, int]] = []
        self.start = self._number({0: 0})
        self.known: set[str] = set()
        self.matched: dict[str, tuple[str, int]] = {}

    def _number(self, places: dict[int, int]) -> int:
        """Add places reached by leaving out letters of a term, then number the state."""
        todo = list(places)
        while todo:
            node = todo.pop()
            for child in self.children[node].values():
                edits = places[node] + 1
                if edits <= self.budget[child] and edits < places.get(child, 99):
                    places[child] = edits
                    todo.append(child)
        key = tuple(sorted(places.items()))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(places)
            self.moves.append({})
        return self.numbers[key]

    def _move(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.budget[node] and edits < after.get(node, 99):
                after[node] = edits

        for node, edits in self.states[state].items():
            reach(node, edits + 1)
            for other, child in self.children[node].items():
                reach(child, edits + (other != letter))
        self.moves[state][letter] = number = self._number(after)
        return number

    def find_all(self, words: set[str]) -> dict[str, tuple[str, int]]:
        """Matches of the words that have one; all are remembered for later texts."""
        if len(self.known) > REMEMBERED:
            self.known, self.matched = set(), {}
        new = words - self.known
        self.known |= new
        for word in new:
            match = self.find(word)
            if match:
                self.matched[word] = match
        return {w: self.matched[w] for w in words & self.matched.keys()}

    def find(self, word: str) -> tuple[str, int] | None:
        state, stem = self.start, None
        for letter in word:
            known = self.moves[state].get(letter)
            state = self._move(state, letter) if known is None else known
            places = self.states[state]
            if not places:
                break
            if self.stems:
                for node, edits in places.items():
                    if edits == 0 and node in self.stems:
                        stem = self.stems[node]
        found = [
            (edits, self.ends[node]) for node, edits in self.states[state].items()
            if node in self.ends and edits <= edits_allowed(self.ends[node])
        ]
        if found and (stem is None or min(found)[0] == 0):
            edits, term = min(found)
            return term, edits
        return (stem, 0) if stem else None


@dataclass
class ToxicModel:
    """Weight of each (term, edits); pairs without a weight say nothing."""

    terms: list[str]
    weights: dict[tuple[str, int], float] = field(default_factory=dict)


def _matches(lowered: str, lexicon: FuzzyLexicon, among: set[str] | None = None) -> list[tuple[str, int, bool]]:
    """(term, edits, quoted) of every matching word in the lower-case text, or of those ``among`` its words."""
    words = _WORD.findall(lowered)
    known = lexicon.find_all(set(words) if among is None else among)
    if not known:
        return []
    spans = [m.span() for m in _WORD.finditer(lowered)]
    out = []
    for i in (i for i, w in enumerate(words) if w in known):
        a, b = spans[i]
        left = lowered[spans[max(0, i - CONTEXT)][0] : a]
        right = lowered[b : spans[min(len(spans) - 1, i + CONTEXT)][1]]
        # An odd number of marks before the term leaves a quotation open.
        opened = sum(left.count(c) for c in set(_OPEN)) % 2 == 1
        out.append((*known[words[i]], opened and any(c in right for c in _CLOSE)))
    return out


def _pieces(lowered: pa.Array) -> Iterator[tuple[TextBlock, Words, np.ndarray]]:
    """Blocks of the texts with their pieces between separators and the hash of each piece."""
    for block in text_blocks(pc.replace_substring_regex(lowered, _APART, " ")):
        words = find_words(block)
        yield block, words, hash_spans(block.data, words.start, words.end).view(np.int64)


def _score(matches: list[tuple[str, int, bool]], model: ToxicModel) -> tuple[float, list[str]]:
    best: dict[str, float] = {}
    for term, edits, quoted in matches:
        weight = model.weights.get((term, edits), 0.0) * (QUOTED_SHARE if quoted else 1.0)
        if weight > 0:
            best[term] = max(weight, best.get(term, 0.0))
    return 1 / (1 + math.exp(BIAS - min(40.0, sum(best.values())))), sorted(best)


def score_text(text: str, model: ToxicModel, lexicon: FuzzyLexicon) -> tuple[float, list[str]]:
    """Score from 0 to 1 and the terms that made it."""
    return _score(_matches(text.lower(), lexicon), model)


def learn_terms(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicModel:
    """Lexicon and weights from at most ``TRAINING_ROWS`` labelled documents of each class."""
    rank = Window.partitionBy("_toxic").orderBy(F.xxhash64("_id"), "_id")
    sample = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("_id"), (F.col(label_col).cast("int") == 1).alias("_toxic"))
        .withColumn("_k", F.row_number().over(rank)).where(F.col("_k") <= TRAINING_ROWS).drop("_k")
    )
    # The sample is bounded by twice TRAINING_ROWS.
    texts = documents.select(F.col(id_col).alias("_own"), F.col(text_col).cast("string").alias("text"))
    given = texts.join(F.broadcast(sample), F.col("_own") == F.col("_id")).where("text is not null").select("_toxic", "text")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), pc.utf8_lower(batch.column(1)).to_pylist(), strict=True):
                found = _WORD.findall(text)
                # A copy repeats the neighbours too, so it adds no context.
                rows = {(w, f"{a} {b}") for a, w, b in zip(["", *found], found, [*found[1:], ""])}
                rows |= {(w[:k] + "*", c) for w, c in rows for k in STEM_LETTERS if len(w) > k} if toxic else set()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([toxic] * len(rows), pa.bool_()), pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string())],
                    ["toxic", "term", "context"],
                )

    seen = given.mapInArrow(words, "toxic boolean, term string, context string")
    counts = seen.groupBy("term").agg(
        F.approx_count_distinct(F.when(F.col("toxic"), F.xxhash64("context"))).alias("bad"),
        F.count(F.when(~F.col("toxic"), 1)).alias("good"),
    )
    # Word beginnings are judged by the matches below; words must stand out here.
    wanted = (F.col("bad") >= LEAST_CONTEXTS) & (F.col("term").endswith("*") | (F.col("bad") >= LEAST_RATIO * (F.col("good") + 0.5)))
    rows = counts.where(wanted).orderBy(F.desc("bad"), "term").limit(20 * MOST_TERMS).collect()
    terms = [r.term for r in rows if not r.term.endswith("*")][:MOST_TERMS]
    begins = Counter(w[:k] + "*" for w in terms for k in STEM_LETTERS if len(w) > k)
    terms += [r.term for r in rows if begins[r.term] >= LEAST_STEM_WORDS]

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            rows = [
                (toxic, term, edits)
                for toxic, text in zip(batch.column(0).to_pylist(), pc.utf8_lower(batch.column(1)).to_pylist(), strict=True)
                for term, edits in {m[:2] for m in _matches(text, lexicon)}
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.bool_(), pa.string(), pa.int32()))], ["toxic", "term", "edits"]
            )

    found = given.mapInArrow(matches, "toxic boolean, term string, edits int").groupBy("term", "edits").agg(
        F.count(F.when(F.col("toxic"), 1)).alias("bad"), F.count(F.when(~F.col("toxic"), 1)).alias("good")
    ).collect()
    counted = {(r.term, r.edits): (r.bad, r.good) for r in found}
    weights = {}
    for term in terms:
        for edits in range(edits_allowed(term) + 1 if not term.endswith("*") else 1):
            bad, good = counted.get((term, edits), (0, 0))
            # Misspellings nobody has written yet count as likely toxic, less so with each edit.
            weights[term, edits] = math.log((bad + 2 - 0.3 * edits) / (good + 0.2 + 0.1 * edits))
    return ToxicModel(terms, weights)


def mark_toxic_words(texts: DataFrame, model: Broadcast) -> Broadcast:
    """Bitmap of the pieces of ``texts`` (text) with a word that counts as toxic.

    Each different piece is matched once.  Pieces are dealt by ranges of the
    alphabet, so that a task builds only the part of the automaton that its
    words share.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, hashes in _pieces(pc.utf8_lower(batch.column(0))):
                first = np.unique(hashes, return_index=True)[1]
                data = block.data.tobytes()
                found = [data[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()).cast(pa.string())], ["word"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = FuzzyLexicon(model.value.terms), model.value.weights
        for batch in batches:
            toxic = [any(weights.get(lexicon.find(w), 0) > 0 for w in _WORD.findall(p)) for p in batch.column(0).to_pylist()]
            hashes = [h for _, _, h in _pieces(batch.column(0).filter(pa.array(toxic, pa.bool_())))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.int64), *hashes]))], ["hash"])

    words = written(texts.mapInArrow(split, "word string").distinct())
    return mark_values(written(words.repartitionByRange("word").mapInArrow(match, "hash long")))


def score_toxicity(
    documents: DataFrame, model: ToxicModel, id_col: str = "doc_id", text_col: str = "text", extra: dict[str, Column] | None = None
) -> DataFrame:
    """(doc_id, any ``extra`` columns, score, terms) for every row; null texts count as empty.

    Repeated rows each get a row, and other columns may have any name.
    """
    extra = extra or {}
    shared = documents.sparkSession.sparkContext.broadcast(model)
    marked = mark_toxic_words(documents.select(F.col(text_col).cast("string").alias("text")), shared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, clean = FuzzyLexicon(shared.value.terms), _score([], shared.value)
        for batch in batches:
            *columns, texts = batch.columns
            lowered = pc.utf8_lower(texts)
            found, row = [clean] * len(texts), 0
            for block, words, hashes in _pieces(lowered):
                hits = np.flatnonzero(is_marked(marked.value, hashes))
                # Words outside the marked pieces cannot count, so only the others meet the automaton.
                among: dict[int, set[str]] = defaultdict(set)
                of = np.searchsorted(words.of, hits, side="right") - 1
                for i, a, b in zip(of.tolist(), words.start[hits].tolist(), words.end[hits].tolist(), strict=True):
                    among[i].update(_WORD.findall(block.data[a:b].tobytes().decode()))
                for i, likely in among.items():
                    found[row + i] = _score(_matches(lowered[row + i].as_py(), lexicon, likely), shared.value)
                row += len(block)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.list_(pa.string()))],
                [*batch.schema.names[:-1], "score", "terms"],
            )

    given = documents.select(
        F.col(id_col).cast("long").alias("doc_id"), *(c.alias(k) for k, c in extra.items()), F.col(text_col).cast("string").alias("text")
    )
    return given.mapInArrow(run, given.drop("text").schema.add("score", "double").add("terms", ArrayType(StringType())))
