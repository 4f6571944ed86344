"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of running text in both directions, across words, and gives each
position a distribution over the languages; a document's probabilities are the mean over all
positions of its text. It is trained in numpy by backpropagation through time on a bounded sample
of labelled documents. Texts are read in windows, side by side; each starts some bytes early on
either side, so that its first labels know what stands around them.

One more output stands for letters that form no learned language. It is trained on random letters
and takes its share from the languages, so encoded data, random strings and other languages score
low. ``accepted`` tells whether a text scores as labelled documents do.

White space, digits and ASCII punctuation read as one space, and case is ignored. Defined results:
a null text or one without a letter gets the language ``und`` with score 0; ties go to the language
first in sorted order. Without a labelled text that has a letter the model knows no language: every
text gets ``und`` with score 0, and all with letters are accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.workspace import text_slices

UNDETERMINED = "und"
TRAIN_DOCUMENTS = 400    # labelled documents in the training sample, over all languages
TRAIN_BYTES = 64         # training reads texts in windows of this size
HIDDEN = 16
EPOCHS = 2
BATCH_WINDOWS = 64
LEARNING_RATE = 0.01
RANDOM_SHARE = 0.2       # windows of random letters in training, per labelled window
WINDOW_BYTES = 256       # positions that a window labels
CONTEXT_BYTES = 16       # positions that it reads on either side besides
WINDOWS_AT_ONCE = 256

# ASCII letters fold to lower case, other ASCII characters to a space.
_FOLD = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
              for b in range(256))


def running_text(text: str) -> bytes:
    """What the network reads of a text: its words, each followed by one space but the last."""
    return b" ".join(text.lower().encode().translate(_FOLD).split())


def random_texts(count: int, random: np.random.Generator) -> list[bytes]:
    """Windows of random letters: every other one of a to z, the rest each from one other script."""
    texts = []
    for number in range(count):
        first, size = (97, 26) if number % 2 else (64 * int(random.integers(3, 752)), 64)
        letters = first + random.integers(0, size, TRAIN_BYTES)
        letters[random.random(TRAIN_BYTES) < (0.15 if number % 4 < 2 else 0.03)] = 32
        texts.append(running_text("".join(map(chr, letters)))[:TRAIN_BYTES])
    return texts


def _side_by_side(texts: list[bytes]) -> np.ndarray:
    """Bytes by (position, text); shorter texts end in zeros, which no running text contains."""
    longest = max(map(len, texts))
    data = np.frombuffer(b"".join(text.ljust(longest, b"\0") for text in texts), np.uint8)
    return np.ascontiguousarray(data.reshape(len(texts), longest).T)


@dataclass
class LanguageModel:
    """Weights by name, those of the forward before those of the backward direction, and languages.

    Long texts that score below ``least_score`` are in none of the languages.
    """

    languages: list[str]
    weights: dict[str, np.ndarray]
    least_score: float = 0.0

    def accepts(self, letters: int, score: float) -> bool:
        """Whether a running text of so many bytes may be in a learned language.

        Scores of short texts vary more, so less is asked of them.
        """
        return letters > 0 and score >= self.least_score - letters ** -0.5

    def _read(self, data: np.ndarray, kept: int) -> tuple[np.ndarray, ...]:
        """States before each step and after the last, by (step, direction, text, unit).

        The backward direction takes the last position first. What each step computed on the way
        is returned for the last ``kept`` steps. Zeros at the end leave its first state empty.
        """
        steps, count = data.shape
        size = self.weights["new_within"].shape[1]
        codes = self._codes(data)
        # A sigmoid is a hyperbolic tangent of half the size.
        gate_input = self.weights["gate_input"].reshape(512, 2 * size) / 2
        gate_within = self.weights["gate_within"] / 2
        new_input, new_within = self.weights["new_input"].reshape(512, size), self.weights["new_within"]
        states = np.zeros((steps + 1, 2, count, size), np.float32)
        gates = np.empty((kept, 2, count, 2 * size), np.float32)
        held, new = np.empty((2, kept, 2, count, size), np.float32)
        gate_given, new_given = np.empty_like(gates[0]), np.empty_like(new[0])
        for t in range(steps):
            before, after = states[t], states[t + 1]
            gate, past, fresh = gates[t % kept], held[t % kept], new[t % kept]
            np.matmul(before, gate_within, out=gate)
            gate += np.take(gate_input, codes[t], 0, out=gate_given, mode="clip")
            np.tanh(gate, out=gate)
            gate += 1
            gate *= 0.5
            np.matmul(before, new_within, out=past)
            np.multiply(past, gate[..., size:], out=fresh)
            fresh += np.take(new_input, codes[t], 0, out=new_given, mode="clip")
            np.tanh(fresh, out=fresh)
            np.subtract(before, fresh, out=after)
            after *= gate[..., :size]
            after += fresh
        return states, gates, held, new

    @staticmethod
    def _codes(data: np.ndarray) -> np.ndarray:
        """Row of the input weights by (step, direction, text)."""
        return np.stack([data, data[::-1].astype(np.intp) + 256], axis=1)

    def _label(self, states: np.ndarray) -> np.ndarray:
        """Probabilities by (language or none, position, text)."""
        steps, _, count, size = states.shape
        ahead, back = states[1:, 0].reshape(-1, size), states[:0:-1, 1].reshape(-1, size)
        found = self.weights["out"][0].T @ ahead.T + self.weights["out"][1].T @ back.T
        found += self.weights["out_bias"][:, None]
        found -= found.max(axis=0)
        np.exp(found, out=found)
        found /= found.sum(axis=0)
        return found.reshape(-1, steps - 1, count)

    def positions(self, data: np.ndarray) -> np.ndarray:
        """Probabilities at each position of texts side by side, by (language or none, position, text)."""
        return self._label(self._read(data, 1)[0])

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all positions, by backpropagation through time."""
        steps, count = data.shape
        states, gates, held, new = self._read(data, steps)
        size = states.shape[3]
        error = self._label(states)
        error[labels, :, np.arange(count)] -= 1
        error *= (data > 0) / np.float32(np.count_nonzero(data))
        by_step = np.stack([error, error[:, ::-1]]).reshape(2, len(error), -1)
        after = states[1:].transpose(1, 3, 0, 2).reshape(2, size, -1)
        grads = {"out": after @ by_step.transpose(0, 2, 1), "out_bias": error.sum(axis=(1, 2))}
        above = (self.weights["out"] @ by_step).reshape(2, size, steps, count).transpose(2, 0, 3, 1)

        gate_back = self.weights["gate_within"].transpose(0, 2, 1)
        new_back = self.weights["new_within"].transpose(0, 2, 1)
        d_gates, d_held, d_new = np.empty_like(gates), np.empty_like(held), np.empty_like(new)
        carried = np.zeros_like(states[0])
        for t in reversed(range(steps)):
            keep, reset = gates[t, ..., :size], gates[t, ..., size:]
            d_state = above[t] + carried
            d_new[t] = d_state * (1 - keep) * (1 - new[t] * new[t])
            d_held[t] = d_new[t] * reset
            d_gates[t, ..., :size] = d_state * (states[t] - new[t])
            d_gates[t, ..., size:] = d_new[t] * held[t]
            d_gates[t] *= gates[t] * (1 - gates[t])
            carried = d_state * keep + d_gates[t] @ gate_back + d_held[t] @ new_back
        before = states[:-1].transpose(1, 3, 0, 2).reshape(2, size, -1)
        for name, found in (("gate_within", d_gates), ("new_within", d_held)):
            grads[name] = before @ found.transpose(1, 0, 2, 3).reshape(2, steps * count, -1)
        codes = self._codes(data).ravel()
        order = np.argsort(codes, kind="stable")
        used, firsts = np.unique(codes[order], return_index=True)
        for name, found in (("gate_input", d_gates), ("new_input", d_new)):
            rows = np.zeros((512, found.shape[3]), np.float32)
            rows[used] = np.add.reduceat(found.reshape(len(codes), -1)[order], firsts)
            grads[name] = rows.reshape(2, 256, -1)
            grads[name][:, 0] = 0  # zeros stand for no text
        return grads

    def text_sums(self, texts: list[bytes]) -> np.ndarray:
        """Sum of the language probabilities over all positions of each running text."""
        sums = np.zeros((len(texts), len(self.languages)))
        if not self.languages:
            return sums
        sizes = np.array([len(text) for text in texts], np.int64)
        counts = -(-sizes // WINDOW_BYTES)
        owners = np.repeat(np.arange(len(texts)), counts)
        starts = WINDOW_BYTES * (np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts))
        firsts = np.maximum(starts - CONTEXT_BYTES, 0)
        ends = np.minimum(starts + WINDOW_BYTES, sizes[owners])
        order = np.argsort(ends - firsts, kind="stable")  # windows of like length go together
        for at in range(0, len(order), WINDOWS_AT_ONCE):
            some = order[at:at + WINDOWS_AT_ONCE]
            data = _side_by_side([texts[owner][first:end + CONTEXT_BYTES] for owner, first, end in zip(
                owners[some].tolist(), firsts[some].tolist(), ends[some].tolist())])
            place = np.arange(len(data))[:, None] + firsts[some]
            found = self.positions(data)[:-1]
            found *= (place >= starts[some]) & (place < ends[some])
            np.add.at(sums, owners[some], found.sum(axis=1).T)
        return sums


def train(texts: list[bytes], labels: list[str], hidden: int = HIDDEN, epochs: int = EPOCHS,
          seed: int = 7) -> LanguageModel:
    """Fit the network to whole running texts and their languages.

    Random letters are added, which belong to no language.
    """
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], {})

    def draw(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) * shape[-2] ** -0.5).astype(np.float32)

    weights = {"out": draw(2, hidden, len(languages) + 1),
               "out_bias": np.zeros(len(languages) + 1, np.float32),
               "gate_input": 4 * draw(2, 256, 2 * hidden), "new_input": 4 * draw(2, 256, hidden),
               "gate_within": draw(2, hidden, 2 * hidden), "new_within": draw(2, hidden, hidden)}
    weights["new_input"][:, 0] = 0
    model = LanguageModel(languages, weights)
    numbers = {language: i for i, language in enumerate(languages)}
    windows, targets = [], []
    for text, label in zip(texts, labels):
        cut = [text[at:at + TRAIN_BYTES] for at in range(0, len(text), TRAIN_BYTES)]
        windows += cut
        targets += [numbers[label]] * len(cut)
    foreign = [text for text in random_texts(int(RANDOM_SHARE * len(windows)) + 1, random) if text]
    windows += foreign
    targets = np.array(targets + [len(languages)] * len(foreign))
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), BATCH_WINDOWS):
            some = order[at:at + BATCH_WINDOWS]
            step += 1
            for k, g in model.gradients(_side_by_side([windows[i] for i in some]),
                                        targets[some]).items():  # Adam
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                weights[k] -= (LEARNING_RATE * first[k] / (1 - 0.9 ** step)
                               / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8))
    return model


def fit_language_model(labelled: DataFrame, documents: int = TRAIN_DOCUMENTS) -> LanguageModel:
    """Train on about ``documents`` texts of ``labelled`` (text, lang), as many for each language.

    Texts are chosen by their hash, and copies count once; null texts and labels are ignored. The
    least score is half of what all but a hundredth of these texts reach.
    """
    labelled = labelled.select("text", "lang", F.xxhash64("text").alias("text_key")).dropna()
    counts = labelled.select("text_key", "lang").distinct().groupBy("lang").count().orderBy("lang").collect()
    if not counts:
        return train([], [])
    # As many texts for each language, and about one at least.
    shares = F.create_map(*(F.lit(value) for lang, count in counts for value in (
        lang, int((1 << 40) * min(1.0, max(1.0, documents / len(counts)) / count)) + 1)))
    wanted = F.pmod("text_key", F.lit(1 << 40)) < shares[F.col("lang")]
    rows = labelled.filter(wanted).dropDuplicates(["text_key", "lang"]).collect()
    texts = sorted((own, row["lang"]) for row in rows if (own := running_text(row["text"])))
    if not texts:
        return train([], [])
    texts, labels = map(list, zip(*texts))
    model = train(texts, labels)
    scores = model.text_sums(texts).max(axis=1) / [len(text) for text in texts]
    model.least_score = float(np.quantile(scores, 0.01)) / 2
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, text_key, lang_pred, score and accepted of each row of ``docs``, from its whole text."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch.column("has_letter").to_pylist()
            for first, texts in text_slices(batch.column("text")):
                texts = [running_text(text.decode()) if letter else b""
                         for text, letter in zip(texts, letters[first:])]
                found, scores, accepted = [], [], []
                for text, sums in zip(texts, model.text_sums(texts)):
                    found.append(model.languages[sums.argmax()] if text and model.languages
                                 else UNDETERMINED)
                    scores.append(min(1.0, float(sums.max(initial=0)) / max(1, len(text))))
                    accepted.append(model.accepts(len(text), scores[-1]))
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("text_key"), pa.array(found, pa.string()),
                     pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                    ["doc_id", "text_key", "lang_pred", "score", "accepted"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return rows.mapInArrow(label, "doc_id long, text_key long, lang_pred string, score double, "
                                  "accepted boolean")
