"""Finding personal data and secrets in text.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers that
stand by themselves.  A linear-chain conditional random field over word shapes
adds what they miss: numbers run together with their neighbours, phone numbers
in national form, keys and passwords.  It labels runs of words that hold a
digit; all other words are fixed as plain text, so each run is decoded exactly
on its own, and Viterbi runs over all runs of a batch at once.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField

from quarry.llm import batches
from quarry.llm.private_data_examples import EXAMPLES
from quarry.sources.tables import table_path

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone")
ADDED = ("phone", "card", "secret")
LABELS = ("O", *(f"{part}-{kind}" for kind in ADDED for part in "BI"))

Span = tuple[str, int, int]


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_octet(digits: str) -> bool:
    """Whether a number, however many zeros lead it, is 255 at most."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") <= 255


def luhn(number: str) -> bool:
    """The check sum that card numbers satisfy."""
    digits = [int(c) for c in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def emails(text: str) -> list[Span]:
    """Addresses from left to right, each looked for from its ``@`` so that long words take no longer."""
    spans, end = [], 0
    for sign in re.finditer("@", text):
        start = sign.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if end <= start < sign.start() and (domain := DOMAIN.match(text, sign.start())):
            end = domain.end()
            spans.append(("email", start, end))
    return spans


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and then by start."""
    spans = emails(text)
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(map(is_octet, m.group().split(".")))]
    for m in CARD.finditer(text):
        number = digits_of(m.group())
        if 16 <= len(number) <= 19 and luhn(number):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m.group())) <= 15]
    return spans


DIGIT = re.compile("[0-9]")
#: What ends a word: white space, and the separators of lists, tables and JSON.
BREAK = re.compile(r"""[\s,;|{}\[\]"<>]""")


def digit_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words (as spans) that all hold a digit, with one space between them."""
    runs, at = [], 0
    while found := DIGIT.search(text, at):
        start = found.start()
        while start > at and not BREAK.match(text, start - 1):
            start -= 1
        space = BREAK.search(text, found.end())
        end = space.start() if space else len(text)
        if runs and start == at + 1 and runs[-1][-1][1] == at and text[at].isspace():
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
        at = end
    return runs


def shape(word: str) -> str:
    """Digits as 9, letters as a or A; runs keep their length up to four."""
    word = re.sub("[0-9]", "9", word[:64])
    word = re.sub("[^\\W0-9_a-z]", "A", re.sub("[a-z]", "a", word))
    return re.sub(r"(.)\1{4,}", r"\1\1\1\1+", word)


def word_features(text: str, start: int, end: int) -> list[str]:
    """What the model knows of a word: its shape, size, make-up and the word before."""
    word = text[start:min(end, start + 256)]
    digits, letters = len(digits_of(word)), sum(c.isalpha() for c in word)
    before = text[max(0, start - 40):start].split()
    before = re.sub(r"[\W0-9]+", "", before[-1].lower()) if before else ""
    hint = re.search("(?i)pass|token|secret|key|pwd", word[:20] + " " + " ".join(text[max(0, start - 24):start].split()[-2:]))
    return [
        "shape " + shape(word), "outline " + re.sub(r"(.)\1*\+?", r"\1", shape(word))[:12],
        f"digits {min(digits, 20)}", f"size {min(len(word).bit_length(), 7)}",
        f"mixed {min(digits, letters, 6) // 3} {len(word) >= 16}",
        f"before {before}", f"hint {bool(hint)} {len(word) >= 8}",
        f"edges {word[0] in '+('} {word[-1] in '.,)'}", "always"]


@dataclass
class Model:
    """Weights of features per label and of neighbouring labels."""

    features: dict[str, int]
    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, words: list[list[str]]) -> np.ndarray:
        known = [[self.features[f] for f in word if f in self.features] for word in words]
        counts = np.array([len(k) for k in known])
        flat = np.array([f for k in known for f in k], np.int64)
        total = np.concatenate([np.zeros((1, len(LABELS))), np.cumsum(self.emissions[flat], axis=0)])
        ends = np.cumsum(counts)
        return total[ends] - total[ends - counts]

    def decode(self, lengths: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The best labels of all runs, whose words follow one another in ``scores``."""
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        start_cost = np.where([label.startswith("I") for label in LABELS], -1e9, 0)
        best = scores[starts] + start_cost
        back = np.zeros((len(scores), len(LABELS)), np.int8)
        final = np.zeros(len(scores), np.int8)
        live = len(starts)
        for t in range(1, int(lengths.max(initial=0)) + 1):
            ended = live
            live = int(np.searchsorted(-lengths, -t, "left"))  # runs of more than t words
            done = np.arange(live, ended)
            final[starts[done] + t - 1] = best[done].argmax(axis=1)
            if not live:
                break
            step = best[:live, :, None] + self.transitions
            at = starts[:live] + t
            back[at] = step.argmax(axis=1)
            best[:live] = step.max(axis=1) + scores[at]
        for t in range(int(lengths.max(initial=0)) - 1, 0, -1):
            at = starts[lengths > t] + t
            final[at - 1] = back[at, final[at]]
        return final


def _allowed() -> np.ndarray:
    """A label I- follows a label of its own kind only."""
    return np.array([[0.0 if not b.startswith("I") or a[2:] == b[2:] else -1e9 for b in LABELS] for a in LABELS])


def read_example(line: str) -> tuple[str, list[Span]]:
    """Text and spans of a line in which spans are written as ``[kind|text]``."""
    text, spans, at = "", [], 0
    for m in re.finditer(r"\[(\w+)\|([^\]]*)\]", line):
        text += line[at:m.start()]
        spans.append((m.group(1), len(text), len(text) + len(m.group(2))))
        text += m.group(2)
        at = m.end()
    return text + line[at:], spans


def train(examples=EXAMPLES, steps: int = 300, decay: float = 0.02) -> Model:
    """Maximum likelihood by Adam, with forward and backward sums over all runs at once."""
    runs, labels = [], []
    for text, spans in map(read_example, examples):
        for run in digit_runs(text):
            runs.append([word_features(text, *word) for word in run])
            own = []
            for start, end in run:
                kind = next((s for s in spans if s[1] < end and start < s[2]), None)
                own.append(0 if kind is None else LABELS.index(
                    ("B-" if kind[1] >= start else "I-") + kind[0]))
            labels.append(own)
    names = {f: i for i, f in enumerate(sorted({f for run in runs for word in run for f in word}))}
    n, width, kinds = len(runs), max(map(len, runs)), len(LABELS)
    x = np.zeros((n, width, len(names)))
    y, real = np.zeros((n, width), np.int64), np.zeros((n, width), bool)
    for i, run in enumerate(runs):
        for t, word in enumerate(run):
            x[i, t, [names[f] for f in word]] = 1
            y[i, t], real[i, t] = labels[i][t], True
    gold = np.eye(kinds)[y] * real[..., None]
    pairs = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:])
    emissions, moves, allowed = np.zeros((len(names), kinds)), np.zeros((kinds, kinds)), _allowed()
    start_cost = np.where([label.startswith("I") for label in LABELS], -1e9, 0)
    total = lambda v, axis: (m := v.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(
        np.exp(v - m).sum(axis=axis))
    state = [np.zeros_like(v) for v in (emissions, emissions, moves, moves)]
    for step in range(1, steps + 1):
        scores = x @ emissions
        cost = moves + allowed
        ahead, behind = np.zeros((2, n, width, kinds))
        ahead[:, 0] = scores[:, 0] + start_cost
        for t in range(1, width):
            moved = total(ahead[:, t - 1, :, None] + cost, 1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], moved, ahead[:, t - 1])
        for t in range(width - 2, -1, -1):
            moved = total(cost + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(real[:, t + 1, None], moved, 0)
        norm = total(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - norm[:, None, None]) * real[..., None]
        joint = np.exp(ahead[:, :-1, :, None] + cost + (scores + behind)[:, 1:, None, :]
                       - norm[:, None, None, None]) * real[:, 1:, None, None]
        steps_now = (np.einsum("ntf,ntk->fk", x, chance - gold) + decay * emissions,
                     joint.sum(axis=(0, 1)) - pairs + decay * moves)
        for value, gradient, k in ((emissions, steps_now[0], 0), (moves, steps_now[1], 2)):
            state[k] = 0.9 * state[k] + 0.1 * gradient
            state[k + 1] = 0.99 * state[k + 1] + 0.01 * gradient ** 2
            value -= 0.1 * state[k] / (1 - 0.9 ** step) / (np.sqrt(state[k + 1] / (1 - 0.99 ** step)) + 1e-8)
    return Model(names, emissions, moves + allowed)


def _trimmed(text: str, kind: str, start: int, end: int) -> Span | None:
    """The span without punctuation around it, if it can be what the label says."""
    if kind == "secret":
        values = [m for m in re.finditer(r"[^=:\"'\s]{8,}", text[start:end]) if DIGIT.search(m.group())]
        if not values:
            return None
        value = values[-1].group().rstrip(".,;!?)*#$%&")  # it follows its name
        begin = start + values[-1].start()
        return (kind, begin, begin + len(value)) if len(value) >= 8 else None
    while start < end and not (text[start] in "+(0123456789"):
        start += 1
    while end > start and not ("0" <= text[end - 1] <= "9"):
        end -= 1
    digits = digits_of(text[start:end])
    fits = 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 7 <= len(digits) <= 15
    return (kind, start, end) if fits else None


def find_spans(texts: list[str], model: Model) -> list[tuple[list[Span], list[Span]]]:
    """Per text, the patterns' spans and those that the model adds.

    An added span never overlaps one of a pattern.
    """
    out = [(pattern_spans(text), []) for text in texts]
    runs = [(i, run) for i, text in enumerate(texts) for run in digit_runs(text)]
    if not runs:
        return out
    words = [word_features(texts[i], *word) for i, run in runs for word in run]
    labels = model.decode(np.array([len(run) for _, run in runs]), model.scores(words))
    k = 0
    for i, run in runs:
        own = labels[k:k + len(run)]
        k += len(run)
        begins = [t for t in range(len(run)) if LABELS[own[t]].startswith("B")]
        for t in begins:
            stop = t + 1
            while stop < len(run) and LABELS[own[stop]].startswith("I"):
                stop += 1
            span = _trimmed(texts[i], LABELS[own[t]][2:], run[t][0], run[stop - 1][1])
            if span and not any(s[1] < span[2] and span[1] < s[2] for s in out[i][0]):
                out[i][1].append(span)
    return out


def written(spans: list[Span]) -> str:
    """``kind:start:end`` of all spans, by kind and start, joined by commas."""
    order = {kind: i for i, kind in enumerate((*KINDS, "secret"))}
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (order[x[0]], x[1])))


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, counts and places (in code points) of personal data.

    The counts and ``base_sha256`` cover the fixed patterns; ``spans`` lists
    the model's findings as well.  A null text is an empty one.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    model = train()

    def find(column):
        found = find_spans([x.as_py() or "" for x in column], model)
        counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS]
        return [*counts,
                pa.array([hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found], pa.string()),
                pa.array([written(base + added) for base, added in found], pa.string())]

    return batches.with_columns_of(docs, "text", [
        *(StructField(f"n_{kind}", LongType()) for kind in KINDS),
        StructField("base_sha256", StringType()), StructField("spans", StringType())], find).drop("text")


def mask_private_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data and secrets in ``text`` replaced by their kind.

    Texts without any stay as they are, null ones included.
    """
    model, columns = train(), docs.columns

    def mask(column):
        texts = column.to_pylist()
        found = find_spans([x or "" for x in texts], model)
        return [pa.array([x if x is None else masked(x, base + added)
                          for x, (base, added) in zip(texts, found)], pa.string())]

    changed = batches.with_columns_of(docs, text, [StructField("__masked", StringType())], mask)
    return changed.select(*(changed["__masked"].alias(text) if c == text else changed[f"`{c}`"] for c in columns))
