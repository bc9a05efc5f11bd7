"""Finding secrets: fixed patterns plus a linear-chain conditional random field.

The patterns catch assignments to password-like names, access key ids and long hex
runs. The random field tags words as the beginning of a secret, its inside, or
outside, from the word's shape, its neighbours and features of the whole file. It is
trained on words of a bounded sample of the corpus, labelled by the patterns; the
pattern's own key words are only one neighbour feature among others, so the model
also finds values that no pattern covers.

Invented lines add kinds of secrets that the patterns miss: values of letters only, passwords
within addresses, and codes that a service issues with its prefix.

Every word is judged, and each line is a chain of its own. Lines in which no word comes
near a secret's score are outside as a whole; the others are decoded by Viterbi.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate, count, takewhile
from operator import add
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import map_texts, text_rows

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
PATTERN_KINDS = ("assign", "access", "hex")
TAGGED = "tagged"

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
TAGS = (OUTSIDE, BEGIN, INSIDE)
WORD = re.compile(r"""[^\s"'`,;()<>\[\]{}]+""")
QUOTED_REST = {quote: re.compile(f"[^{quote}\\n]*(?={quote})") for quote in "\"'"}
KEY_START = re.compile("[A-Za-z_.-]+")
JOINED = re.compile("([^=:]+)[=:]+(?=[^=:])")
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HEX_VALUE = re.compile("[0-9a-f]+")
LOGIN = re.compile("://[^/:@]*:[^/@]+@")  # a password within an address
ISSUED = re.compile("[A-Za-z]{2,8}(?:[_-][A-Za-z0-9]+)*[_-](?=[A-Za-z]*[0-9])[A-Za-z0-9]{16,}")  # a service's prefix, then a long code
PLAIN_WORD = re.compile(r"[^\W\d_]?[^\W\d_A-Z]+[.!?:]?")
KNOWN_WORDS = 100_000
TRAINING_TEXTS = 2_000

SECRET_KEYS = (
    "password passwd pass pwd passphrase secret token apikey key auth credential credentials access private signing login pin"
).split()
HARMLESS_KEYS = (
    "title name class path file user host url type color city note version id model author subject label mode format"
    " language source target http https mailto from to date time"
).split()
LEADING_WORDS = {"bearer", "basic", *SECRET_KEYS}
SYLLABLES = "an ber cor dal en fer gor hin il jor kel lan mer nor ol per qui ras sta ter un ver wil hor se bat ple the ing tion".split()


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns by start, then kind; positions count characters, the end is exclusive."""
    found = [Span(*m.span(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    found += [Span(*m.span(), "access") for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    found += [Span(*m.span(), "hex") for m in HEX_RUN.finditer(text)]
    return sorted(found, key=lambda s: (s.start, PATTERN_KINDS.index(s.kind)))


class Word(NamedTuple):
    start: int
    end: int
    features: tuple[str, ...]


def key_features(name: str) -> tuple[str, ...]:
    """The parts of a key's name, so that db_pass and userPass have one in common."""
    return tuple(f"key:{part.lower()}" for part in NAME_PART.findall(name[-40:])) or ("key:",)


def own_features(word: str) -> tuple[str, ...]:
    """What a word says by itself: its shape, and the key it is assigned to if it holds one."""
    joined = JOINED.match(word)
    value = word[joined.end() :] if joined else word
    n = len(value)
    classes = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in value[:40])
    digits, letters = classes.count("0"), classes.count("a") + classes.count("A")
    turns = sum(a != b for a, b in zip(classes, classes[1:]))
    return (
        "always",
        f"length:{min(12, n // 2)}",
        f"digits:{5 * digits // len(classes)}",
        f"letters:{5 * letters // len(classes)}",
        f"turns:{5 * turns // len(classes)}",
        f"case:{value.upper() == value}{value.lower() == value}{'aA' in classes}",
        f"hex:{HEX_VALUE.fullmatch(value) is not None}",
        f"marks:{''.join(sorted(set(classes) - set('Aa0')))[:4]}",
        *(("login",) if "@" in word and LOGIN.search(word) else ()),
        *(("issued",) if len(value) > 18 and ISSUED.fullmatch(value) else ()),
        *(key_features(joined[1]) if joined else ()),
    )


def before_features(before: str, earlier: str) -> tuple[str, ...]:
    """What the word before says: a key with its mark, a mark after a key, or a plain word."""
    if before[-1:] in ("=", ":"):
        return key_features(before if before.strip(":=") else earlier)
    return (f"before:{before.lower()}" if before.lower() in LEADING_WORDS else "loose",)


def file_features(text: str) -> tuple[str, ...]:
    return (
        f"assignments:{min(3, text.count('=') * 500 // (len(text) + 1))}",
        f"code:{any(x in text for x in ('import ', 'def ', '#!/', '();', 'export '))}",
    )


def word_runs(text: str, wanted: Callable[[int, int], bool] = lambda start, end: True) -> Iterator[list[Word]]:
    """The words of each wanted line with all their features."""
    whole = file_features(text)
    at = 0
    for line in text.split("\n"):
        words = list(WORD.finditer(line)) if wanted(at, at + len(line)) else []
        names = ["", "", *(m[0] for m in words)]
        if words:
            yield [
                Word(at + m.start(), at + m.end(), (*own_features(m[0]), *before_features(names[i + 1], names[i]), *whole))
                for i, m in enumerate(words)
            ]
        at += len(line) + 1


class ChainModel:
    """A linear-chain conditional random field over the three tags; runs start and end outside."""

    def __init__(self) -> None:
        self.weights: dict[str, list[float]] = {}
        self.moves = [[0.0, 0.0, -9.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]  # an inside never follows an outside

    def score(self, features: tuple[str, ...]) -> list[float]:
        known = [w for w in map(self.weights.get, features) if w]
        return [sum(w[t] for w in known) for t in TAGS]

    def scores(self, run: list[Word]) -> list[list[float]]:
        return [self.score(word.features) for word in run]

    def viterbi(self, run: list[Word]) -> list[int]:
        return self.best_tags(self.scores(run))

    def best_tags(self, rows: list[list[float]]) -> list[int]:
        best, back = self.moves[OUTSIDE], []
        for i, row in enumerate(rows):
            if i:
                steps = [max((best[a] + self.moves[a][b], -a) for a in TAGS) for b in TAGS]
                back.append([-a for _, a in steps])
                best = [s for s, _ in steps]
            best = [s + x for s, x in zip(best, row)]
        tags = [max(TAGS, key=lambda t: (best[t] + self.moves[t][OUTSIDE], -t))]
        for came_from in reversed(back):
            tags.append(came_from[tags[-1]])
        return tags[::-1]

    def move_gains(self) -> tuple[float, float]:
        """The most that a move to a secret's tag, and one back from it, can add over staying outside."""
        to_secret = max(max(row[BEGIN], row[INSIDE]) for row in self.moves)
        from_secret = max(self.moves[BEGIN][OUTSIDE], self.moves[INSIDE][OUTSIDE])
        return to_secret - self.moves[OUTSIDE][OUTSIDE], from_secret - self.moves[OUTSIDE][OUTSIDE]

    def marginals(self, run: list[Word]) -> tuple[list[list[float]], list[list[list[float]]]]:
        """Tag and move probabilities by the forward-backward algorithm."""
        rows = self.scores(run)
        n = len(rows)
        move = [[math.exp(x) for x in r] for r in self.moves]
        emit = [[math.exp(x - max(r)) for x in r] for r in rows]
        ahead = [[move[OUTSIDE][t] * emit[0][t] for t in TAGS]]
        for i in range(1, n):
            row = [emit[i][b] * sum(ahead[-1][a] * move[a][b] for a in TAGS) for b in TAGS]
            total = sum(row)
            ahead.append([x / total for x in row])
        behind = [[move[t][OUTSIDE] for t in TAGS]]
        for i in range(n - 1, 0, -1):
            row = [sum(move[a][b] * emit[i][b] * behind[0][b] for b in TAGS) for a in TAGS]
            total = sum(row)
            behind.insert(0, [x / total for x in row])

        def shares(values: list[float]) -> list[float]:
            total = sum(values)
            return [v / total for v in values]

        tags = [shares([ahead[i][t] * behind[i][t] for t in TAGS]) for i in range(n)]
        pairs = []
        for i in range(1, n):
            flat = shares([ahead[i - 1][a] * move[a][b] * emit[i][b] * behind[i][b] for a in TAGS for b in TAGS])
            pairs.append([flat[3 * a : 3 * a + 3] for a in TAGS])
        return tags, pairs

    def fit(self, examples: list[tuple[list[Word], list[int]]], passes: int = 12, rate: float = 0.3) -> ChainModel:
        """Stochastic gradient ascent on the likelihood, with steps that shrink per feature."""
        squares: dict[str, list[float]] = defaultdict(lambda: [1e-6] * 3)
        for _ in range(passes):
            for run, tags in examples:
                expected, pairs = self.marginals(run)
                for word, tag, shares in zip(run, tags, expected):
                    if shares[tag] > 0.995:
                        continue
                    steps = [(tag == t) - shares[t] for t in TAGS]
                    for feature in word.features:
                        w, q = self.weights.setdefault(feature, [0.0] * 3), squares[feature]
                        for t in TAGS:
                            step = steps[t] - 1e-4 * w[t]
                            q[t] += step * step
                            w[t] += rate * step / math.sqrt(q[t])
                for a, b, shares_ab in zip(tags, tags[1:], pairs):
                    for x in TAGS:
                        for y in TAGS:
                            if (x, y) != (OUTSIDE, INSIDE):
                                self.moves[x][y] += 0.02 * ((x, y) == (a, b)) - 0.02 * shares_ab[x][y]
        return self


class Leanings(dict):
    """By how much a word's score, or its effect on the next word's, favours a secret; kept for words that come again."""

    def __init__(self, score: Callable[[str], list[float]]) -> None:
        self.score = score

    def __missing__(self, word: str) -> float:
        if len(self) > KNOWN_WORDS:
            self.clear()
        row = self.score(word)
        self[word] = found = max(row[BEGIN], row[INSIDE]) - row[OUTSIDE]
        return found


class Tagger:
    """Tags the secrets of texts with a model."""

    def __init__(self, model: ChainModel) -> None:
        self.model = model
        self.shapes: dict[tuple, list[float]] = {}
        self.own = Leanings(self.score_word)
        self.near = Leanings(self.score_neighbour)

    def score_word(self, word: str) -> list[float]:
        if not PLAIN_WORD.fullmatch(word) or HEX_VALUE.fullmatch(word):
            return self.model.score(own_features(word))
        # Plain words of one shape have the same features.
        shape = (len(word), word[0].isupper(), word[1:].islower(), word[-1].isalpha() or word[-1])
        if shape not in self.shapes:
            self.shapes[shape] = self.model.score(own_features(word))
        return self.shapes[shape]

    def score_neighbour(self, word: str) -> list[float]:
        # What follows a mark depends on the key before it, so it is always looked at.
        return [0.0, math.inf, 0.0] if word[-1:] in ("=", ":") else self.model.score(before_features(word, ""))

    def spans(self, text: str) -> Iterator[Span]:
        """The tagged spans; every word of every line is judged."""
        if not self.model.weights:
            return
        whole = self.model.score(file_features(text))
        to_secret, from_secret = self.model.move_gains()
        each = max(whole[BEGIN], whole[INSIDE]) - whole[OUTSIDE] + to_secret
        at = 0
        for line in text.split("\n"):
            words = WORD.findall(line)
            leanings = list(map(add, map(self.own.__getitem__, words), map(self.near.__getitem__, ["", *words])))
            # A line is outside as a whole if no stretch of words can make up for the moves to and from a secret's tags.
            if words and max(leanings) + each + max(0.0, from_secret) >= 0:
                stretches = accumulate(leanings, lambda total, x: (total if total > 0 else 0.0) + x + each, initial=0.0)
                if max(stretches) + from_secret >= 0:
                    yield from self.line_spans(line, at, words, whole)
            at += len(line) + 1

    def line_spans(self, line: str, at: int, words: list[str], whole: list[float]) -> Iterator[Span]:
        near = map(self.model.score, map(before_features, ["", *words], ["", "", *words]))
        rows = [[a + b + c for a, b, c in zip(*x, whole)] for x in zip(map(self.score_word, words), near)]
        start = end = -1
        for m, tag in zip(WORD.finditer(line), self.model.best_tags(rows)):
            if start >= 0 and tag != INSIDE:
                yield Span(at + start, at + end, TAGGED)
                start = -1
            if tag != OUTSIDE:
                start, end = (m.start() if start < 0 else start), m.end()
        if start >= 0:
            yield Span(at + start, at + end, TAGGED)


def labelled_runs(text: str, plain_lines: int | None = None) -> Iterator[tuple[list[Word], list[int]]]:
    """Runs with tags from the fixed patterns: words that a matched value touches are secret.

    Of the lines without a match, only the first ``plain_lines`` are taken.
    """
    spans = pattern_spans(text)
    values = [(ASSIGNMENT.match(text, s.start).start(2) if s.kind == "assign" else s.start, s.end) for s in spans]
    plain = count()

    def wanted(start: int, end: int) -> bool:
        return any(a < end and start < b for a, b in values) or plain_lines is None or next(plain) < plain_lines

    for run in word_runs(text, wanted):
        tags, open_until = [], -1
        for word in run:
            hit = next((end for start, end in values if start < word.end and word.start < end), None)
            tags.append(OUTSIDE if hit is None else INSIDE if open_until > word.start else BEGIN)
            open_until = hit or -1
        yield run, tags


def lessons(text: str) -> Iterator[tuple[list[Word], list[int]]]:
    """The neighbourhoods of a text's first secrets, and a few stretches without any."""
    left = {True: 4, False: 3}
    for run, tags in labelled_runs(text, plain_lines=3):
        for at in range(0, len(run), 8):
            part = run[at : at + 8], tags[at : at + 8]
            left[any(part[1])] -= 1
            if left[any(part[1])] >= 0:
                yield part


def taught_lines(n: int = 1200) -> Iterator[tuple[list[Word], list[int]]]:
    """Invented secrets that no pattern covers, and harmless values of the same kinds."""
    chance = random.Random(11)
    name = lambda: "".join(chance.choice(SYLLABLES) for _ in range(chance.randrange(2, 4)))
    kinds = [
        lambda: "".join(name().capitalize() for _ in range(chance.randrange(2, 5))),
        lambda: "".join(chance.choices(ascii_letters, k=chance.randrange(10, 40))),
        lambda: "".join(chance.choices(ascii_letters + digits, k=chance.randrange(10, 40))),
        lambda: "".join(chance.choices(ascii_letters + digits + "!$%&*+-_.~^#@", k=chance.randrange(8, 24))),
        lambda: name() + name() + name(),
    ]
    harmless = [*kinds[:1], kinds[4], name, lambda: f"{name()}.{name()}", lambda: f"/{name()}/{name()}", lambda: str(chance.randrange(10**6))]
    loose = [
        name,
        kinds[0],
        kinds[4],
        lambda: kinds[4]().capitalize(),
        lambda: chance.choice(SECRET_KEYS),
        lambda: f"https://{name()}.com/{name()}/{name()}?{name()}={name()}",
        lambda: f"{name()}{chance.randrange(100)}@{name()}.org",
        lambda: f"http://{name()}.org:{chance.randrange(10**4)}/@{name()}/{name()}-{name()}-{chance.randrange(10**5)}",
        lambda: "-".join([*chance.choices(SYLLABLES, k=chance.randrange(2, 9)), name(), str(chance.randrange(10**4))]),
        lambda: f"20{chance.randrange(10, 40)}-{chance.randrange(10, 13)}-{chance.randrange(10, 29)}",
    ]
    code = lambda *sizes: "".join(chance.choices(ascii_letters + digits, k=chance.randrange(*sizes)))
    given = [  # secrets that need no key before them
        lambda: f"{name()}://{name()}:{chance.choice([name() + '7', code(8, 20)])}@{name()}.{name()}.com:{chance.randrange(10**4)}/{name()}",
        lambda: f"{name()}{chance.choice('_-')}{code(20, 44)}",
        lambda: f"{name()[:4]}-{chance.randrange(10**9, 10**10)}-{code(16, 30)}",
    ]
    forms = ['{0} = "{1}"', "{0}: {1}", "{0}={1}", '"{0}": "{1}",', "{2} {0}={1} {2}", "{2} {2} {0}: {1} {2}"]
    for i in range(n):
        secret = i % 2
        key = chance.choice(SECRET_KEYS if secret else HARMLESS_KEYS)
        key = chance.choice([key, key.upper(), key.capitalize(), f"{name()}_{key}", f"{name()}{key.capitalize()}"])
        value = chance.choice(kinds if secret else harmless)()
        text = chance.choice(forms).format(key, value, name())
        if i % 8 == 1:
            text = f"{chance.choice(['', 'Authorization: ', name() + ' '])}{chance.choice(['Bearer', 'bearer', 'Basic'])} {value}"
        if i % 8 == 3:
            value = chance.choice(given)()
            text = chance.choice(["{0}", "{1} {0}", "{1} {1} {0} {1}", "{1}: {0}"]).format(value, name())
        if i % 8 == 2:
            text = " ".join(chance.choice(loose)() for _ in range(8)) + "."
        at = text.rindex(value) if secret else len(text)
        for run in word_runs(text):
            yield run, [BEGIN if w.start <= at < w.end else OUTSIDE for w in run]


def train_tagger(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_texts: int = TRAINING_TEXTS
) -> ChainModel:
    """Fits the model on invented assignments and at most ``training_texts`` texts, half of them with a secret's key word.

    Texts are chosen by a hash of their id, at most 20,000 characters each.
    """
    texts = text_rows(docs, id_col, text_col).where(F.length("text").between(1, 20_000))
    keyed = F.greatest(*[F.contains("text", F.lit(x)) for x in ("password", "token", "secret", "AKIA", "key=")])
    drawn = F.xxhash64("doc_id")
    # One id from each of a fixed number of hash classes, so no task ever holds more than the sample.
    chosen = (
        texts.groupBy(keyed, F.pmod(drawn, F.lit(training_texts // 2)))
        .agg(F.min(F.struct(F.xxhash64(drawn), "doc_id"))["doc_id"].alias("doc_id"))
        .collect()
    )
    ids = sorted({row.doc_id for row in chosen})
    sample = texts.where(F.col("doc_id").isin(ids)).dropDuplicates(["doc_id"]).orderBy("doc_id").collect() if ids else []
    examples = [*taught_lines(), *(lesson for row in sample for lesson in lessons(row.text))]
    random.Random(12).shuffle(examples)
    return ChainModel().fit(examples)


def value_rests(text: str, base: list[Span]) -> Iterator[Span]:
    """What follows a matched assignment up to the closing quote, or else to the end of the word."""
    for span in base:
        if span.kind == "assign":
            value = ASSIGNMENT.match(text, span.start).start(2)
            quoted = QUOTED_REST.get(text[value - 1])
            rest = quoted and quoted.match(text, span.end) or WORD.match(text, span.end)
            if rest and rest[0]:
                yield Span(*rest.span(), TAGGED)


def uncovered(text: str, tagged: list[Span], base: list[Span]) -> Iterator[Span]:
    """The parts of tagged spans that no pattern match covers, each place once."""
    at = first = 0
    for span in sorted(tagged):
        at = max(at, span.start)
        while first < len(base) and base[first].end <= at:
            first += 1
        for match in takewhile(lambda b: b.start < span.end, map(base.__getitem__, range(first, len(base)))):
            if match.end > at:
                # The start of a longer key name, as in db_password, is no secret.
                if match.start > at and not (match.kind == "assign" and KEY_START.fullmatch(text, at, match.start)):
                    yield Span(at, match.start, TAGGED)
                at = match.end
        if at < span.end:
            yield Span(at, span.end, TAGGED)
            at = span.end


def find_spans(text: str, model: ChainModel, tagger: Tagger | None = None) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and those together with the parts of tagged ones that they leave open."""
    base = pattern_spans(text)
    added = [*value_rests(text, base), *(tagger or Tagger(model)).spans(text)]
    added = uncovered(text, added, base)
    return base, sorted([*base, *added], key=lambda s: (s.start, s.kind == TAGGED, s.kind not in ("assign",), s.kind))


def mask(text: str, spans: list[Span], placeholder: str) -> str:
    parts, at = [], 0
    for span in spans:
        if span.end > at:
            parts += [text[at : span.start], placeholder] if span.start >= at else []
            at = span.end
    return "".join([*parts, text[at:]])


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    placeholder: str = "[secret]",
    model: ChainModel | None = None,
    carry: bool = False,
) -> DataFrame:
    """``doc_id``, the spans found and the text with every span replaced by ``placeholder``.

    ``base_spans`` holds the pattern matches, ``spans`` all; each is a list of ``kind:start:end``.
    NULL and empty texts have no spans and an empty masked text. ``carry`` adds the other
    columns as the struct ``carried``.
    """
    model = model or train_tagger(docs, id_col, text_col)
    tagger = Tagger(model)

    def scan(text: str) -> tuple[list[str], list[str], str]:
        base, spans = find_spans(text, model, tagger)
        written_as = lambda found: [f"{s.kind}:{s.start}:{s.end}" for s in found]
        return written_as(base), written_as(spans), mask(text, spans, placeholder)

    return map_texts(
        text_rows(docs, id_col, text_col, carry),
        lambda texts: [scan(text) for text in texts],
        "base_spans array<string>, spans array<string>, masked_text string",
    )


def count_kind(spans: str, kind: str):
    """How many entries of a span list are of one kind."""
    return F.size(F.filter(spans, lambda s: s.startswith(f"{kind}:"))).cast("long")
