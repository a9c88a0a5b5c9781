"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Rules find the regular forms. A character-level bidirectional LSTM with CRF
transitions, trained on labelled spans, adds forms that the rules do not state. It
reads overlapping windows around digits and @ signs, since none of the four kinds
is without them, and every character takes its label from the window it lies
deepest in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.columns import unused_name

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is only tried from its first digit: a later start could not match either.
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")
WINDOW, STRIDE = 64, 32
TRAINING_CHARS = 1 << 16
Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    done, sign = 0, text.find("@")
    while sign >= 0:
        name = text[done:sign]
        start = sign - (len(name) - len(name.rstrip(LOCAL)))
        found = DOMAIN.match(text, sign + 1) if start < sign else None
        done = found.end() if found else sign + 1
        if found:
            yield "email", start, done
        sign = text.find("@", done)


def _luhn(digits: str) -> bool:
    twice = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[-1::-2])) + sum(twice[int(d)] for d in digits[-2::-2])) % 10 == 0


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")  # a part may have more zeros than int() takes digits
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def rule_spans(text: str) -> list[Span]:
    """Spans of regular forms, by kind and then by start; matches of a kind do not overlap."""
    if not TRIGGER.search(text):
        return []
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(_at_most_255(p) for p in m.groups())]
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m.group()) <= 15]
    return found


def _codes(text: str) -> np.ndarray:
    """Characters as numbers below 130; 128 stands for all beyond ASCII and 129 for none."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), 128).astype(np.int64)


def _windows(codes: np.ndarray) -> np.ndarray:
    """Starts of the windows around digits and @ signs."""
    near = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64))
    middle = np.maximum((near - STRIDE // 2) // STRIDE, 0)
    last = max(0, (len(codes) - 1) // STRIDE)
    steps = np.unique(np.concatenate((middle - 1, middle, middle + 1)))
    return steps[(steps >= 0) & (steps <= last)] * STRIDE


def _cut(codes: np.ndarray, starts: np.ndarray, empty: int) -> np.ndarray:
    padded = np.concatenate((codes, np.full(WINDOW, empty)))
    return padded[starts[:, None] + np.arange(WINDOW)]


class SpanTagger:
    """A bidirectional LSTM over characters with CRF transitions; tag 0 is none, 2k+1 begins kind k and 2k+2 continues it."""

    def __init__(self, hidden: int = 16, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, 2 * len(KINDS) + 1

        def some(*shape: int) -> np.ndarray:
            return draw.normal(0, 0.2, shape)

        self.weights = [some(2, 130, 4 * hidden), some(2, hidden, 4 * hidden), some(2 * hidden, self.tags), np.zeros(self.tags), some(self.tags, self.tags)]
        self.weights[0][:, :, hidden : 2 * hidden] += 1  # remember by default

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Scores of each tag at each place, [time, window, tag], and what the way back needs."""
        seen, recur, out, bias, _ = self.weights
        n, time = x.shape
        both = np.stack((x, x[:, ::-1]))
        h = c = np.zeros((2, n, self.hidden))
        steps = []
        for t in range(time):
            z = seen[np.arange(2)[:, None], both[:, :, t]] + h @ recur
            gates = 1 / (1 + np.exp(-z[..., : 3 * self.hidden]))
            new = np.tanh(z[..., 3 * self.hidden :])
            i, f, o = np.split(gates, 3, axis=-1)
            before, c = (h, c), f * c + i * new
            squashed = np.tanh(c)
            h = o * squashed
            steps.append((before, i, f, o, new, squashed, h))
        states = np.stack([s[-1] for s in steps])
        joined = np.concatenate((states[:, 0], states[::-1, 1]), axis=-1)
        return joined @ out + bias, [both, steps, joined]

    def _crf(self, scores: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the negative log-likelihood by scores and by transitions."""
        time, n, k = scores.shape
        move = np.exp(self.weights[4])
        local = np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, back = np.empty_like(local), np.ones_like(local)
        ahead[0] = local[0] / local[0].sum(axis=1, keepdims=True)
        for t in range(1, time):
            ahead[t] = ahead[t - 1] @ move * local[t]
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        for t in range(time - 2, -1, -1):
            back[t] = (back[t + 1] * local[t + 1]) @ move.T
            back[t] /= back[t].sum(axis=1, keepdims=True)
        by_score = ahead * back
        by_score /= by_score.sum(axis=2, keepdims=True)
        pairs = ahead[:-1, :, :, None] * move * (back[1:] * local[1:])[:, :, None, :]
        by_move = (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
        by_score[np.arange(time)[:, None], np.arange(n), tags.T] -= 1
        np.subtract.at(by_move, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        return by_score / n, by_move / n

    def _gradients(self, x: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        seen, recur, out, _, _ = self.weights
        scores, (both, steps, joined) = self._forward(x)
        by_score, by_move = self._crf(scores, tags)
        grads = [np.zeros_like(seen), np.zeros_like(recur), np.einsum("tnh,tnk->hk", joined, by_score), by_score.sum(axis=(0, 1)), by_move]
        by_state = by_score @ out.T
        half = self.hidden
        by_state = np.stack((by_state[:, :, :half], by_state[::-1, :, half:]), axis=1)
        dh = dc = np.zeros((2, x.shape[0], half))
        by_gate: list[np.ndarray] = []
        for t in range(x.shape[1] - 1, -1, -1):
            (h0, c0), i, f, o, new, squashed, _ = steps[t]
            dh = dh + by_state[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz = np.concatenate((dc * new * i * (1 - i), dc * c0 * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)), axis=-1)
            by_gate.append(dz)
            grads[1] += h0.transpose(0, 2, 1) @ dz
            dh, dc = dz @ recur.transpose(0, 2, 1), dc * f
        letters = both.transpose(2, 0, 1)[::-1]
        for way, each in enumerate(np.stack(by_gate).transpose(1, 0, 2, 3)):
            own = letters[:, way].ravel() == np.arange(seen.shape[1])[:, None]
            grads[0][way] = own.astype(float) @ each.reshape(-1, each.shape[-1])
        return grads

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int = 500, batch: int = 64, rate: float = 0.03) -> SpanTagger:
        """Train with Adam on windows of character numbers and their tags."""
        draw = np.random.default_rng(1)
        mean, square = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            some = draw.integers(len(x), size=batch)
            for w, g, m, s in zip(self.weights, self._gradients(x[some], tags[some]), mean, square):
                g = np.clip(g, -1, 1)
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window."""
        scores, _ = self._forward(x)
        best, came = scores[0], []
        for now in scores[1:]:
            ways = best[:, :, None] + self.weights[4]
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + now
        tags = [best.argmax(axis=1)]
        for back in reversed(came):
            tags.append(back[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)


def training_windows(texts: list[str], spans: list[list[Span]]) -> tuple[np.ndarray, np.ndarray]:
    """Windows around digits and @ signs of labelled texts, with the tags of their spans."""
    xs, ys = [np.zeros((0, WINDOW), dtype=np.int64)], [np.zeros((0, WINDOW), dtype=np.int64)]
    for text, found in zip(texts, spans):
        codes, tags = _codes(text), np.zeros(len(text), dtype=np.int64)
        for kind, start, stop in found:
            tags[start] = 2 * KINDS.index(kind) + 1
            tags[start + 1 : stop] = 2 * KINDS.index(kind) + 2
        starts = _windows(codes)
        xs.append(_cut(codes, starts, 129))
        ys.append(_cut(tags, starts, 0))
    return np.concatenate(xs), np.concatenate(ys)


def _plausible(kind: str, part: str) -> bool:
    """Whether a span of the model could be what it says: a cut-off piece of a longer token is not."""
    digits = sum("0" <= c <= "9" for c in part)
    return {"email": "@" in part[1:-3], "ip": part.count(".") == 3 and 4 <= digits <= 12, "card": 13 <= digits <= 19, "phone": 9 <= digits <= 15}[kind]


def model_spans(tagger: SpanTagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger sees in each text, reconciled over its windows."""
    coded = [_codes(t) if TRIGGER.search(t) else np.zeros(0, dtype=np.int64) for t in texts]
    starts = [_windows(c) if len(c) else np.zeros(0, dtype=np.int64) for c in coded]
    out: list[list[Span]] = []
    for text, codes, own in zip(texts, coded, starts):
        found: list[Span] = []
        tags = np.zeros(len(codes) + WINDOW, dtype=np.int64)
        for at in range(0, len(own), 1024):
            some = own[at : at + 1024]
            for start, window in zip(some.tolist(), tagger.decode(_cut(codes, some, 129))):
                first = 0 if start == 0 else STRIDE // 2  # its middle, and the text's first characters
                tags[start + first : start + WINDOW - STRIDE // 2] = window[first : WINDOW - STRIDE // 2]
        places = np.flatnonzero(tags[: len(codes)])
        while len(places):
            start = int(places[0])
            kind = (int(tags[start]) - 1) // 2
            stop = start + 1
            while stop < len(codes) and tags[stop] == 2 * kind + 2:
                stop += 1
            part = text[start:stop]
            apart = not (text[start - 1 : start].isalnum() or text[stop : stop + 1].isalnum())
            if apart and part == part.strip() and _plausible(KINDS[kind], part):
                found.append((KINDS[kind], start, stop))
            places = places[np.searchsorted(places, stop) :]
        out.append(found)
    return out


def find_spans(tagger: SpanTagger, text: str) -> tuple[list[Span], list[Span]]:
    """Spans by the rules, and those together with the model's that touch none of them, by kind and start."""
    rules = rule_spans(text)
    added = [s for s in model_spans(tagger, [text])[0] if all(s[2] <= r[1] or s[1] >= r[2] for r in rules)]
    return rules, sorted(rules + added, key=lambda s: (KINDS.index(s[0]), s[1]))


def train_on_rules(docs: DataFrame, rows: int = 1500) -> SpanTagger:
    """A tagger fitted to spans that the rules find in at most about ``rows`` texts with digits or @ signs.

    Of a text longer than TRAINING_CHARS a stretch of that length takes part,
    from anywhere in it. Each phone number also takes part without its country code, a form that the
    rules leave out.
    """
    held = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    spare = F.greatest(F.length("text") - TRAINING_CHARS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("text"), spare) + 1).cast("int")
    drawn = held.select("doc_id", F.col("text").substr(start, F.lit(TRAINING_CHARS)).alias("text")).sample(min(1.0, rows / max(held.count(), 1)), seed=2)
    texts = [r.text for r in drawn.limit(2 * rows).collect()]
    spans = [rule_spans(t) for t in texts]
    for text, found in list(zip(texts, spans)):
        for kind, start, stop in found:
            bare = re.sub(r"^\+[0-9]+ ", "", text[start:stop])
            if kind == "phone" and bare != text[start:stop]:
                before = text[max(0, start - 40) : start]
                texts.append(before + bare + text[stop : stop + 40])
                spans.append([(k, s - start + len(before), e - start + len(before)) for k, s, e in found if s >= start - len(before) and e < start] + [("phone", len(before), len(before) + len(bare))])
    x, tags = training_windows(texts, spans)
    return SpanTagger().fit(x, tags) if len(x) else SpanTagger()


SPANS = "array<struct<kind: string, start: int, stop: int>>"


def personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """``docs`` with ``rule_spans`` and ``spans``: all personal data found in text, in code points, stop excluded.

    A NULL text has none. Columns that already have these names are replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    @F.arrow_udf(f"struct<rules: {SPANS}, every: {SPANS}>")
    def find(text: pa.Array) -> pa.Array:
        found = [find_spans(tagger, t.as_py() or "") for t in text]
        named = [[[dict(zip(("kind", "start", "stop"), s)) for s in spans] for spans in column] for column in zip(*found)] or [[], []]
        return pa.StructArray.from_arrays([pa.array(c, kind) for c in named], ["rules", "every"])

    found = unused_name(docs, "found")
    rows = docs.withColumn(found, find("text"))
    return rows.withColumns({"rule_spans": F.col(found)["rules"], "spans": F.col(found)["every"]}).drop(found)


def redact(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """``docs`` with each piece of personal data in text replaced by its kind, as in ``<email>``."""

    @F.arrow_udf("string")
    def clean(text: pa.Array) -> pa.Array:
        out = []
        for t in text:
            t = t.as_py()
            done, parts = 0, []
            for kind, start, stop in sorted(find_spans(tagger, t)[1], key=lambda s: (s[1], -s[2])) if t else ():
                if start >= done:
                    parts += [t[done:start], f"<{kind}>"]
                done = max(done, stop)
            out.append("".join([*parts, t[done:]]) if parts else t)
        return pa.array(out, pa.string())

    return docs.withColumn("text", clean("text"))
