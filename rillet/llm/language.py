"""Language identification with a small byte convolutional network.

The network reads fixed-length windows of UTF-8 bytes. Filters of several widths slide
over a window, each filter keeps its highest response (max pooling), and a softmax layer
turns the responses into one probability per language. A text's prediction is the mean
over all its windows, so whole texts count. Training runs in numpy on a bounded sample of
labelled windows; applying the model is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.textarrays import ragged, row_blocks, text_buffer

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNDETERMINED = "und"
# Labelled documents sampled per language for training, and windows taken from each.
TRAIN_DOCUMENTS = 600
TRAIN_WINDOWS = 4


@dataclass
class ByteConvNet:
    """Filter tables (one value per width, offset, byte and filter) and the softmax layer."""

    labels: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray
    _pairs: list = field(default_factory=list, repr=False)

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """The highest response of every filter in each window (windows: n x WINDOW_BYTES)."""
        # A filter's response is a sum over its bytes, so bytes are looked up two at a time.
        if not self._pairs:
            for width, table in self.filters.items():
                for at in range(0, width - 1, 2):
                    pair = (table[at][:, None, :] + table[at + 1][None, :, :]).reshape(1 << 16, FILTERS)
                    self._pairs.append((width, at, pair))
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        out = np.zeros((len(windows), len(self.filters) * FILTERS), np.float32)
        for k, (width, table) in enumerate(self.filters.items()):
            size = WINDOW_BYTES - width + 1
            total = sum(pair.take(pairs[:, at:at + size], axis=0) for w, at, pair in self._pairs if w == width)
            if width % 2:
                total += table[width - 1].take(windows[:, width - 1:], axis=0)
            out[:, k * FILTERS:(k + 1) * FILTERS] = total.max(axis=1)
        return np.maximum(out, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(self.responses(windows) @ self.weights + self.bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: list[str], epochs: int = 12, rate: float = 0.01, seed: int = 5) -> ByteConvNet:
    """Fit a network to labelled windows with Adam (windows: n x WINDOW_BYTES bytes)."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    truth = np.searchsorted(names, labels)
    # Languages weigh the same, whatever their share of the windows.
    balance = (len(truth) / len(names) / np.bincount(truth, minlength=len(names)))[truth]
    parameters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    parameters += [rng.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(names))).astype(np.float32),
                   np.zeros(len(names), np.float32)]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    steps = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            x, rows = windows[batch].astype(np.int64), np.arange(len(batch))[:, None]
            peaks, pooled = [], []
            for table, width in zip(parameters, WIDTHS):
                size = WINDOW_BYTES - width + 1
                response = sum(table[j][x[:, j:j + size]] for j in range(width))
                peaks.append(response.argmax(axis=1))
                pooled.append(response.max(axis=1))
            hidden = np.concatenate(pooled, axis=1)
            active = np.maximum(hidden, 0)
            error = _softmax(active @ parameters[-2] + parameters[-1])
            error[rows[:, 0], truth[batch]] -= 1
            error *= balance[batch, None] / len(batch)
            back = (error @ parameters[-2].T) * (hidden > 0)
            gradients = []
            for k, width in enumerate(WIDTHS):
                gradient = np.zeros_like(parameters[k])
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(width):
                    np.add.at(gradient[j], (x[rows, peaks[k] + j], np.arange(FILTERS)), part)
                gradients.append(gradient)
            gradients += [active.T @ error, error.sum(axis=0)]
            steps += 1
            for p, g, m, v in zip(parameters, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** steps)) / (np.sqrt(v / (1 - 0.999 ** steps)) + 1e-8)
    return ByteConvNet(names, dict(zip(WIDTHS, parameters)), parameters[-2], parameters[-1])


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of each text as rows of WINDOW_BYTES (the last one filled with zeros), and
    the number of rows of each text."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW_BYTES)
    out = np.zeros(int(counts.sum()) * WINDOW_BYTES, np.uint8)
    out[ragged((np.cumsum(counts) - counts) * WINDOW_BYTES, sizes)] = data
    return out.reshape(-1, WINDOW_BYTES), counts


def fit(docs: DataFrame, usable: Column, documents: int = TRAIN_DOCUMENTS, seed: int = 3) -> ByteConvNet | None:
    """Train on windows of about ``documents`` labelled documents per language.

    Only rows where ``usable`` holds and ``lang`` and ``text`` are present are read. Copies of
    a text count once, so the sample is bounded. None if there are no such rows.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not counts:
        return None
    # A document is drawn by a hash of its text, with a chance that suits its language's count.
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1_000_000))
    chances = F.create_map(*[F.lit(x) for lang, n in counts.items()
                             for x in (lang, min(1_000_000, 1 + int(1_000_000 * documents / n)))])
    cuts = [F.substring("text", (F.pmod(F.xxhash64(F.lit(i), "text"), F.greatest(F.length("text") - WINDOW_BYTES, F.lit(1)))
                                 + 1).cast("int"), F.lit(WINDOW_BYTES)) for i in range(TRAIN_WINDOWS)]
    sample = (labelled.where(draw < chances[F.col("lang")])
              .select("lang", F.xxhash64("text").alias("key"), F.array(*cuts).alias("cuts")).dropDuplicates(["lang", "key"])
              .select("lang", F.explode("cuts").alias("text")).toArrow().combine_chunks())
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = [t.encode()[:WINDOW_BYTES].ljust(WINDOW_BYTES, b"\0") for t in sample["text"].to_pylist()]
    return train(np.frombuffer(b"".join(texts), np.uint8).reshape(-1, WINDOW_BYTES), sample["lang"].to_pylist())


def _predict(batches: Iterator[pa.RecordBatch], model: ByteConvNet, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for block in row_blocks(batches, max_bytes=1 << 18):
        windows, counts = windows_of(*text_buffer(block.column("text")))
        total = np.zeros((len(counts), len(model.labels)))
        has = np.flatnonzero(counts)
        if len(has):
            p = np.concatenate([model.probabilities(windows[i:i + 128]) for i in range(0, len(windows), 128)])
            total[has] = np.add.reduceat(p.astype(np.float64), (np.cumsum(counts) - counts)[has]) / counts[has, None]
        best = total.argmax(axis=1)
        labels = pa.array(np.array(model.labels, dtype=object)[best], pa.string())
        kept = [block.column(name) for name in schema.names[:-2]]
        yield pa.RecordBatch.from_arrays([*kept, labels, pa.array(np.minimum(total[np.arange(len(best)), best], 1.0))],
                                         schema=schema)


def identify(docs: DataFrame, model: ByteConvNet | None, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row with ``lang_pred`` and ``score`` (0 to 1).

    Texts that are null or have no letter get ``und`` and 0, and so does every text
    without a model.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    chosen = docs.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(keep)], letters.alias("_letters"), "text")
    names = [*(f"_{i}" for i in range(len(keep))), "_letters"]
    if model is None:
        found = chosen.select(*names, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        schema = chosen.select(*names, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

        def predict(batches):
            from pyspark.sql.pandas.types import to_arrow_schema
            return _predict(batches, model, to_arrow_schema(schema))

        found = chosen.mapInArrow(predict, schema)
    return found.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)],
                        F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("_letters"), F.col("score")).otherwise(0.0).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that training never sees."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def predict_languages(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id, held_out, lang_pred, score``, from a model trained on the rows
    that are not held out. Rows without text and repeated rows are predicted like others."""
    model = fit(docs, ~held_out(F.col("doc_id")))
    return (identify(docs, model, ["doc_id"])
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def keep_identified(docs: DataFrame, least_score: float = 0.4) -> DataFrame:
    """The documents whose language is known with a score of at least ``least_score``."""
    model = fit(docs, ~held_out(F.col("doc_id")))
    found = identify(docs, model, [*docs.columns])
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)).select(*docs.columns)
