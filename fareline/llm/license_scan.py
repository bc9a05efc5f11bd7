"""Which licences documents declare, by a trained paragraph classifier.

A paragraph is a line, or a sentence that is wrapped over several lines.
A sparse logistic regression over word n-grams gives every paragraph with licensing words
a probability per licence family, with one more class for paragraphs that license
nothing or name no known family. It learns from the names of licences in many sentence
forms, some of which only speak about a licence. Its temperature is fitted on forms and
notices that a first model has not seen. A prediction counts when the paragraph also has
most n-grams of one of the family's names or notices. Training takes a few thousand short
texts on the driver; scanning uses SQL functions only, row by row and without a shuffle,
with the weights as a constant map.
"""

from __future__ import annotations

import json
import math
import random
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import text_rows
from fareline.llm.license_notices import DECLARING, LOOK_ALIKES, MENTIONING, NAMES, NOTICES, OTHER_NAMES

UNKNOWN = "unknown"
# Every name and notice has one of these; no paragraph without them could be confirmed, so those are not judged.
CUES = (
    r"(?i)\b(?:(?:un|sub)?licen[cs]e|copyright|rights\s+reserved|public\s+domain|redistribut|SPDX\b|permission\s+is\s+hereby"
    r"|proprietary|creative\s+commons|free\s+software|[AL]?GPL|MPL|Mozilla\s+Public|CC[ -]?(?:BY|0)|Apache[ -]2|ASL\s+2"
    r"|GNU\b|Affero|unencumbered|free\s+to\s+copy|endorse\s+or|part\s+of\s+this|(?-i:MIT\b|BSD\b))"
)
# Line ends after which no sentence goes on: those after a closing mark, though not after "v.", and empty lines.
SENTENCE_END = r"""(?<=(?<!\bv)[.!?]["')]?)[ \t\r]*\n|\n[^\p{L}\p{N}\n]*\n"""
# A version written right after a licence's short name, as in GPLv3, is a word of its own.
JOINED_VERSION = r"(gpl|mpl|cc)(v?[0-9])"
# The German word "mit" is no licence; in lower case, the name is only told by the word after it.
GERMAN_WITH = r"\bmit\b(?![ -]+licen[cs]e)"
NOT_WORD = r"[^\p{L}\p{N}]+"
MIN_WEIGHT = 0.02
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7
MAX_TEMPERATURE = 4.0


def word_ngrams(text: str) -> set[str]:
    """Lower-case words and word pairs of a paragraph."""
    words = [w for w in re.split(r"[\W_]+", re.sub(JOINED_VERSION, r"\1 \2", re.sub(GERMAN_WITH, " ", text).lower())) if w]
    return {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}


def variants(notices: list[str], seed: int, copies: int) -> list[str]:
    """The notices with words left out and others around them."""
    chance = random.Random(seed)
    filler = [w for text in LOOK_ALIKES for w in text.split()]
    made = list(notices)
    for text in notices:
        for _ in range(copies):
            kept = [w for w in text.split() if chance.random() > 0.1]
            around = [chance.choices(filler, k=chance.randrange(6)) for _ in range(2)]
            made.append(" ".join([*around[0], *kept, *around[1]]))
    return made


@dataclass(frozen=True)
class LicenseModel:
    families: list[str]
    weights: dict[str, list[float]]
    bias: list[float]
    temperature: float
    notices: dict[str, list[str]] = field(default_factory=lambda: {f: [*NAMES.get(f, []), *texts] for f, texts in NOTICES.items()})


def probabilities(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def examples(seed: int, copies: int, wanted: Callable[[int], bool] = lambda place: True) -> Iterator[tuple[str, str]]:
    """Paragraphs with their families, from the sentence forms, notices and look-alikes at the wanted places of their lists."""
    chance = random.Random(seed)
    at_wanted = lambda texts: [text for i, text in enumerate(texts) if wanted(i)]
    known = [name for names in NAMES.values() for name in names]
    for family, names in (*NAMES.items(), (UNKNOWN, OTHER_NAMES)):
        for name in names:
            yield from ((form.format(name), family) for form in at_wanted(DECLARING))
    for name in known:
        yield from ((form.format(*chance.sample([name, chance.choice(known)], 2)), UNKNOWN) for form in at_wanted(MENTIONING))
    for family, texts in (*NOTICES.items(), (UNKNOWN, LOOK_ALIKES)):
        yield from ((text, family) for text in variants(at_wanted(texts), chance.randrange(10**6), copies))


@lru_cache(maxsize=1)
def train_license_model(copies: int = 12, steps: int = 150) -> LicenseModel:
    """Fits the classifier with an L1 penalty, on ``copies`` variants of each notice and look-alike besides the sentence forms."""
    families = [*NAMES, "proprietary", UNKNOWN]

    def fit(rows: list[tuple[str, str]]) -> tuple[dict[str, int], np.ndarray]:
        grams = [word_ngrams(text) for text, _ in rows]
        counts = Counter(g for row in grams for g in row)
        column = {g: i for i, g in enumerate(sorted(g for g, n in counts.items() if n >= 4))}
        x, labels = table(grams, column), np.array([families.index(family) for _, family in rows])
        y = np.eye(len(families), dtype=np.float32)[labels]
        balance = (1 / np.bincount(labels))[labels][:, None].astype(np.float32) / len(families)
        w = np.zeros((x.shape[1], len(families)), np.float32)
        for _ in range(steps):
            w += 6.0 * x.T @ ((y - probabilities(x @ w)) * balance)
            w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - 6e-4, 0)
        return column, w

    def table(grams: list[set[str]], column: dict[str, int]) -> np.ndarray:
        filled = np.zeros((len(grams), len(column) + 1), np.float32)
        filled[:, -1] = 1
        for i, row in enumerate(grams):
            filled[i, [column[g] for g in row if g in column]] = 1
        return filled

    column, w = fit(list(examples(0, copies, lambda place: place % 4 != 3)))
    unseen = list(examples(1, 2, lambda place: place % 4 == 3))
    scores = table([word_ngrams(text) for text, _ in unseen], column) @ w
    truth = [families.index(family) for _, family in unseen]
    loss = lambda t: -np.log(probabilities(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = min((t / 20 for t in range(2, int(20 * MAX_TEMPERATURE) + 1)), key=loss)

    column, w = fit(list(examples(2, copies)))
    sparse = {g: [round(float(x), 4) for x in w[i]] for g, i in column.items() if np.abs(w[i]).max() >= MIN_WEIGHT}
    return LicenseModel(families, sparse, [round(float(x), 4) for x in w[-1]], temperature)


def classify(text: str, model: LicenseModel) -> tuple[str, float]:
    """The most probable family of one paragraph, as the scan computes it."""
    known = [model.weights[g] for g in word_ngrams(text) if g in model.weights]
    scores = [(b + math.fsum(w[i] for w in known)) / model.temperature for i, b in enumerate(model.bias)]
    shares = probabilities(np.array([scores]))[0]
    return model.families[int(shares.argmax())], float(shares.max())


def words_of(paragraph: Column) -> Column:
    lowered = F.lower(F.regexp_replace(paragraph, GERMAN_WITH, " "))
    return F.filter(F.split(F.regexp_replace(lowered, JOINED_VERSION, "$1 $2"), NOT_WORD), lambda w: w != "")


def constant(value: object, kind: str) -> Column:
    """A literal of a nested type."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def judge_paragraph(paragraph: Column, model: LicenseModel) -> Column:
    """``text, family, probability, similarity`` of one paragraph."""
    weights = constant(model.weights, "map<string,array<double>>")
    templates = constant(
        [{"family": f, "grams": sorted(word_ngrams(t))} for f, texts in model.notices.items() for t in texts],
        "array<struct<family:string,grams:array<string>>>",
    )
    # Looking up a key in a map reads the whole map, so n-grams without any use are dropped first.
    used = set(model.weights).union(*(word_ngrams(t) for texts in model.notices.values() for t in texts))
    vocabulary = constant(sorted(used), "array<string>")
    names = F.array(*map(F.lit, model.families))

    def ngrams(words: Column) -> Column:
        following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
        pairs = F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b))
        return F.array_intersect(F.concat(words, pairs), vocabulary)

    def scored(grams: Column) -> Column:
        start = F.array(*[F.lit(float(b)) for b in model.bias])
        total = F.aggregate(
            grams,
            start,
            lambda sums, g: F.coalesce(F.zip_with(sums, F.try_element_at(weights, g), lambda a, b: a + b), sums),
        )
        return F.struct(grams.alias("grams"), F.transform(total, lambda s: s / model.temperature).alias("scores"))

    def named(row: Column) -> Column:
        top = F.array_max(row["scores"])
        spread = F.aggregate(row["scores"], F.lit(0.0), lambda total, s: total + F.exp(s - top))
        family = F.get(names, (F.array_position(row["scores"], top) - 1).cast("int"))
        return F.struct(row["grams"].alias("grams"), family.alias("family"), (1 / spread).alias("probability"))

    def compared(row: Column) -> Column:
        own = F.filter(templates, lambda t: t["family"] == row["family"])
        shares = F.transform(own, lambda t: F.size(F.array_intersect(t["grams"], row["grams"])) / F.size(t["grams"]))
        return F.struct(
            paragraph.alias("text"),
            row["family"].alias("family"),
            row["probability"].alias("probability"),
            F.coalesce(F.array_max(shares), F.lit(0.0)).alias("similarity"),
        )

    # Each step binds the one before to a name, so nothing is computed twice.
    steps = F.array(words_of(paragraph))
    for step in (ngrams, scored, named, compared):
        steps = F.transform(steps, step)
    return F.get(steps, F.lit(0))


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: LicenseModel | None = None
) -> DataFrame:
    """``doc_id, licenses, notices`` for every row.

    ``notices`` lists each line with licensing words, and each sentence with such words that is
    wrapped over several lines: its family, the family's probability and the similarity to the family's closest notice. ``licenses`` holds the
    confirmed families, sorted; it is empty for NULL and empty texts and where nothing is
    declared.
    """
    model = model or train_license_model()
    wrapped = F.filter(F.split("text", SENTENCE_END), lambda part: part.contains("\n"))
    paragraphs = F.filter(F.concat(F.split("text", "\n"), wrapped), lambda part: part.rlike(CUES))
    found = F.when(F.col("text").rlike(CUES), F.transform(paragraphs, lambda part: judge_paragraph(part, model)))
    confirmed = F.filter(
        "notices",
        lambda n: (n["family"] != UNKNOWN)
        & (n["probability"] >= MIN_PROBABILITY)
        & (n["similarity"] >= MIN_SIMILARITY),
    )
    return (
        text_rows(docs, id_col, text_col)
        .select("doc_id", F.coalesce(found, F.array()).alias("notices"))
        .select("doc_id", F.array_sort(F.array_distinct(F.transform(confirmed, lambda n: n["family"]))).alias("licenses"), "notices")
    )
