"""Toxicity of texts, from a small bidirectional gated recurrent network.

A word's input is the sum of a learned vector for the word and the mean of
learned vectors for its runs of four characters, so unseen forms of a known
stem are recognised.  The network reads windows of words in both directions,
attention pools its states, and a text scores as its highest window; windows
overlap by half and cover the whole text.  Training (plain numpy) knows labels
of texts only, and so teaches the highest window of each text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.llm.arrow import slices

#: Labelled texts that the network learns from, at most.
TRAINING_TEXTS = 4000
WINDOW, STRIDE = 32, 16
HIDDEN, WIDTH = 8, 12
WORD_ROWS, CHAR_ROWS = 1 << 15, 1 << 15
EPOCHS, BATCH = 10, 128
#: Steps of training at least, however few the texts.
STEPS = 300
#: Learned vectors move this much faster than the network's own weights.
SPREAD = 60
#: How often training looks for the highest window of each text.
LOOKS = 5
#: Words whose inputs each Python worker keeps; the memory is emptied when full.
CACHED_WORDS = 150_000


def split_words(text: str | None) -> list[str]:
    return (text or "").lower().replace(".", " ").replace(",", " ").split()


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of each word's own vector; then rows of all runs of four characters and the word each belongs to."""
    own = np.fromiter((xxhash.xxh3_64_intdigest(w) % WORD_ROWS for w in words), np.int32, len(words))
    data = np.frombuffer((" " + " ".join(words) + " ").encode(), np.uint8).astype(np.uint32)
    space = data == 32
    word = np.cumsum(space, dtype=np.int32) - 1
    inside = ~(space[1:-2] | space[2:-1])
    code = data[:-3]
    for k in range(1, 4):
        code = code * np.uint32(0x01000193) + data[k: len(data) - 3 + k]
    code ^= code >> np.uint32(15)
    return own, (code[inside] % CHAR_ROWS).astype(np.int32), word[:-3][inside]


class Network:
    """The parameters, the forward pass and one training step.

    Arrays of states and gates have an axis for the two directions; gates are update, reset and candidate.
    """

    def __init__(self, params: dict[str, np.ndarray] | None = None, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.p = params or {
            "word": draw(0.01, WORD_ROWS, WIDTH), "char": draw(0.01, CHAR_ROWS, WIDTH),
            "input": draw(WIDTH**-0.5, 2, WIDTH, 3 * HIDDEN), "state": draw(HIDDEN**-0.5, 2, HIDDEN, 3 * HIDDEN),
            "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32), "attend": draw(0.1, 2, HIDDEN, 1),
            "out": draw(0.5, 2, HIDDEN, 1), "offset": np.zeros(1, np.float32),
        }
        self.scale: dict[str, float] = {}
        self.seen = {} if params else {k: np.full(v.shape, 1e-6, np.float32) for k, v in self.p.items() if k not in ("word", "char")}

    def inputs(self, features: tuple) -> np.ndarray:
        """A vector for each word."""
        own, code, word = features
        out = self.p["word"][own]
        if len(code):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            counts = np.diff(np.append(starts, len(word)))
            for i in range(0, len(starts), 1 << 15):  # bounds the memory of gathered rows
                own = starts[i: i + (1 << 15)]
                rows = self.p["char"][code[own[0]: own[-1] + counts[i + len(own) - 1]]]
                out[word[own]] += np.add.reduceat(rows, own - own[0]) / counts[i: i + len(own), None]
        return out

    def gates(self, inputs: np.ndarray) -> np.ndarray:
        """By direction, what each word adds to the gates; row 0 stands for the padding of short texts."""
        out = np.concatenate([np.zeros((1, WIDTH), np.float32), inputs]) @ self.p["input"]
        out += self.p["bias"]
        return out

    def logits(self, gates: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Logit of each window (a column of word rows), keeping two numbers of each state."""
        n, both = windows.shape[1], 2 * HIDDEN
        to_switch, to_new = (np.ascontiguousarray(x) for x in np.split(self.p["state"], [both], axis=2))
        # What a state adds to its place's attention, and to the logit if all attention were there.
        read = np.concatenate([self.p["attend"], self.p["out"]], axis=2)
        state, x = np.zeros((2, n, HIDDEN), np.float32), np.empty((2, n, 3 * HIDDEN), np.float32)
        seen = np.empty((len(windows), 2, n, 2), np.float32)
        for t in range(len(windows)):
            np.take(gates[0], windows[t], 0, out=x[0], mode="clip")
            np.take(gates[1], windows[-1 - t], 0, out=x[1], mode="clip")
            switch = state @ to_switch
            switch += x[:, :, :both]
            switch *= 0.5
            np.tanh(switch, out=switch)
            switch *= 0.5
            switch += 0.5
            new = state @ to_new
            new *= switch[:, :, HIDDEN:]
            new += x[:, :, both:]
            np.tanh(new, out=new)
            state -= new
            state *= switch[:, :, :HIDDEN]
            state += new
            np.matmul(state, read, out=seen[t])
        attention, adds = np.moveaxis(seen[:, 0] + seen[::-1, 1], 2, 0)
        weight = np.exp(np.where(windows == 0, -30, attention))
        return (weight * adds).sum(0) / weight.sum(0) + self.p["offset"][0]

    def learn(self, features: tuple, windows: np.ndarray, truth: np.ndarray, importance: np.ndarray, rate: float) -> None:
        """One step of gradient descent, scaled by past gradients."""
        p, both, n = self.p, 2 * HIDDEN, windows.shape[1]
        inputs = self.inputs(features)
        gates = self.gates(inputs)
        turned = np.stack([windows, windows[::-1]])
        x = np.stack([gates[0][turned[0]], gates[1][turned[1]]], axis=1)
        state, steps = np.zeros((2, n, HIDDEN), np.float32), []
        states = np.empty((len(windows), 2, n, HIDDEN), np.float32)
        for t in range(len(windows)):
            u = state @ p["state"]
            switch = 0.5 + 0.5 * np.tanh(0.5 * (x[t, :, :, :both] + u[:, :, :both]))
            new = np.tanh(x[t, :, :, both:] + switch[:, :, HIDDEN:] * u[:, :, both:])
            steps.append((state, switch, new, u[:, :, both:]))
            state = states[t] = new + switch[:, :, :HIDDEN] * (state - new)
        turn = lambda a: np.stack([a[:, 0], a[::-1, 1]], axis=1)
        placed = turn(states)
        weight = np.exp(np.where(windows == 0, -30, (placed @ p["attend"])[..., 0].sum(1)))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tdbh->dbh", weight, placed)
        logit = (pooled @ p["out"])[..., 0].sum(0) + p["offset"][0]

        d_logit = ((1 / (1 + np.exp(-logit)) - truth) * importance / n).astype(np.float32)
        grad = {"out": np.einsum("dbh,b->dh", pooled, d_logit)[..., None], "offset": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * p["out"].transpose(0, 2, 1)
        d_weight = np.einsum("dbh,tdbh->tb", d_pooled, placed)
        d_score = weight * (d_weight - (weight * d_weight).sum(0))
        grad["attend"] = np.einsum("tb,tdbh->dh", d_score, placed)[..., None]
        d_states = turn(weight[:, None, :, None] * d_pooled + d_score[:, None, :, None] * p["attend"].transpose(0, 2, 1))
        d_x, d_state = np.empty_like(x), np.zeros_like(state)
        grad["state"], back = np.zeros_like(p["state"]), p["state"].transpose(0, 2, 1)
        for t in range(len(windows) - 1, -1, -1):
            state, switch, new, u = steps[t]
            z, r = switch[:, :, :HIDDEN], switch[:, :, HIDDEN:]
            d = d_states[t] + d_state
            d_new = d * (1 - z) * (1 - new * new)
            d_x[t] = np.concatenate([d * (state - new) * z * (1 - z), d_new * u * r * (1 - r), d_new], axis=2)
            d_u = np.concatenate([d_x[t, :, :, :both], d_new * r], axis=2)
            grad["state"] += state.transpose(0, 2, 1) @ d_u
            d_state = d * z + d_u @ back
        rows = np.stack([_summed(d_x[:, k].reshape(-1, 3 * HIDDEN), turned[k].ravel(), len(inputs) + 1) for k in (0, 1)])
        grad["bias"], grad["input"] = rows.sum(1, keepdims=True), inputs.T @ rows[:, 1:]
        d_inputs = (rows[:, 1:] @ p["input"].transpose(0, 2, 1)).sum(0)
        for name, g in grad.items():
            self._move(name, slice(None), g, rate)
        own, code, word = features
        used, where = np.unique(own, return_inverse=True)
        self._move("word", used, _summed(d_inputs, where, len(used)), rate)
        if len(code):
            share = (1 / np.bincount(word, minlength=len(own))[word]).astype(np.float32)
            used, where = np.unique(code, return_inverse=True)
            self._move("char", used, _summed(d_inputs[word] * share[:, None], where, len(used)), rate)

    def _move(self, name: str, rows, gradient: np.ndarray, rate: float) -> None:
        if name in ("word", "char"):
            # One scale for the whole table: what many texts share moves far, what one text has hardly moves.
            self.scale[name] = self.scale.get(name, 0.0) + float((gradient * gradient).max())
            self.p[name][rows] -= SPREAD * rate * gradient / np.sqrt(self.scale[name] + 1e-12)
        else:
            self.seen[name] += gradient * gradient
            self.p[name] -= rate * gradient / np.sqrt(self.seen[name])


def _summed(values: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of each group."""
    out = np.zeros((n, values.shape[1]), np.float32)
    order = np.argsort(groups, kind="stable")
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    out[groups[order][starts]] = np.add.reduceat(values[order], starts)
    return out


def windows_of(lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each window's words in the joined texts (-1: padding), one window a column; windows per text."""
    starts, ends, counts, at = [], [], [], 0
    for n in lengths:
        own = [*range(0, n - WINDOW, STRIDE), max(0, n - WINDOW)] if n else []
        starts.extend(at + s for s in own)
        ends.extend([at + n] * len(own))
        counts.append(len(own))
        at += n
    place = np.arange(WINDOW, dtype=np.int32)[:, None] + np.array(starts, np.int32)
    return np.where(place < np.array(ends, np.int32), place, np.int32(-1)), np.array(counts)


def _scores(net: Network, gates: np.ndarray, words: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Logit of every window, some hundred windows at a time."""
    padded = np.append(words, 0).astype(np.intp)
    parts = [net.logits(gates, padded[windows[:, i: i + 1024]]) for i in range(0, windows.shape[1], 1024)]
    return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def train(texts: list[str], labels: list[int], seed: int = 0) -> dict[str, np.ndarray] | None:
    """Parameters learned from labelled texts; none when the texts do not show both labels."""
    split = [(words, y) for words, y in ((split_words(t), y) for t, y in zip(texts, labels)) if words]
    truth = np.array([y for _, y in split], np.float32)
    if len(set(truth.tolist())) < 2:
        return None
    known: dict[str, int] = {}
    ids = [np.array([known.setdefault(w, len(known) + 1) for w in words], np.int32) for words, _ in split]
    del split
    vocabulary = list(known)
    windows, counts = windows_of([len(x) for x in ids])
    joined, firsts = np.append(np.concatenate(ids), np.int32(0)), np.cumsum([0, *counts[:-1]])
    features = word_features(vocabulary)
    bounds = np.searchsorted(features[2], np.arange(len(vocabulary) + 1))
    importance = np.where(truth == 1, min(4.0, (1 - truth.mean()) / truth.mean()), 1).astype(np.float32)
    net, rng = Network(seed=seed), np.random.default_rng(seed)
    epochs = max(EPOCHS, -(-STEPS * BATCH // len(truth)))
    for epoch in range(epochs):
        if epoch < epochs // LOOKS:  # before the scores mean anything, look everywhere
            best = firsts + rng.integers(0, counts)
        elif epoch % (epochs // LOOKS) == 0:
            scores = _scores(net, net.gates(net.inputs(features)), joined[:-1], windows)
            best = np.array([f + np.argmax(scores[f: f + c]) for f, c in zip(firsts, counts)])
        order = rng.permutation(len(truth))
        for i in range(0, len(order), BATCH):
            pick = order[i: i + BATCH]
            used, where = np.unique(joined[windows[:, best[pick]]], return_inverse=True)
            where = where.reshape(WINDOW, len(pick)) + (used[0] != 0)
            used = used[used > 0] - 1
            lengths = bounds[used + 1] - bounds[used]
            chars = np.concatenate([features[1][bounds[w]: bounds[w + 1]] for w in used])
            net.learn((features[0][used], chars, np.repeat(np.arange(len(used)), lengths)), where, truth[pick],
                      importance[pick], 0.1 if epoch < epochs * 2 // 3 else 0.03)
    return net.p


class Rows(dict):
    """Row of each word in a table, from 1; new words get the next rows."""

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self) + 1
        return row


class Scorer:
    """Scores texts, remembering what words add to the gates."""

    def __init__(self, params: dict[str, np.ndarray]):
        self.net = Network(params)
        self.forget()

    def forget(self) -> None:
        self.rows = Rows()
        self.gates = self.net.gates(np.zeros((0, WIDTH), np.float32))

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        """Between 0 and 1 for each text; 0 for one without words."""
        if len(self.rows) > CACHED_WORDS:
            self.forget()
        split, before = [split_words(t) for t in texts], len(self.rows)
        words = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(split)), np.int32)
        if len(self.rows) > before:
            new = list(islice(self.rows, before, None))
            if len(self.rows) >= self.gates.shape[1]:  # room for twice the words, so that few calls copy
                self.gates = np.pad(self.gates, ((0, 0), (0, 2 * len(self.rows) + 1 - self.gates.shape[1]), (0, 0)))
            self.gates[:, before + 1: len(self.rows) + 1] = self.net.gates(self.net.inputs(word_features(new)))[:, 1:]
        windows, counts = windows_of([len(x) for x in split])
        out, logits = np.zeros(len(texts)), _scores(self.net, self.gates, words, windows)
        if len(logits):
            full = counts > 0
            highest = np.maximum.reduceat(logits, np.cumsum([0, *counts[full][:-1]]))
            out[full] = 1 / (1 + np.exp(-highest.astype(np.float64)))
        return out


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    most: int) -> tuple[list[str], list[int]]:
    """At most ``most`` labelled texts, drawn by a hash of their ids; null ids and labels take no part."""
    few = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label")).orderBy(F.xxhash64("id"), "id").limit(most)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(few), "id")
    rows = found.where("text is not null").limit(2 * most).toPandas().sort_values(["id", "text"]).drop_duplicates("text")
    return rows["text"].tolist(), rows["label"].tolist()


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", keep: list[str] | None = None, most: int = TRAINING_TEXTS) -> DataFrame:
    """Per document its id (or the columns ``keep``) and ``toxicity``, from 0 to 1.

    ``labels`` holds the ids and labels (1: toxic) to learn from.  Every text
    is scored whole; null and empty texts, and all texts when ``labels`` does
    not show both labels, score 0.
    """
    spark, keep = docs.sparkSession, keep or [id_col]
    params = train(*labelled_sample(docs, labels, id_col, text_col, label_col, most))
    shipped = spark.sparkContext.broadcast(params)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shipped.value) if shipped.value else None
        for batch in slices(batches, 1 << 19):
            texts = batch.column(0).to_pylist()
            scores = scorer(texts) if scorer else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(scores)], names=["row", "toxicity"])

    row = F.struct(*keep).alias("row")
    schema = docs.select(row).schema.add("toxicity", "double")
    return docs.select(F.col(text_col), row).mapInArrow(score, schema)
