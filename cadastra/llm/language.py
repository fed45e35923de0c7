"""Language identification with a convolutional network over bytes.

Filters of two, three and four bytes slide over windows of fixed length; each
filter's largest response in a window feeds a softmax over the languages.  The
network is trained in numpy on labelled texts.  A text's prediction is the
mean over all its windows, weighted by their letters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.rows import map_rows
from cadastra.operators.common import bounded_broadcast, materialize

EMBEDDING = 8
# Filters by the number of bytes they span.
FILTERS = {2: 4, 3: 6, 4: 6}
WIDEST = max(FILTERS)
# Places of the widest filter in a window, a power of two.
PLACES = 256
WINDOW = PLACES + WIDEST - 1
# Labelled texts per language that the network is trained on, one window of each.
TRAINING_TEXTS = 1_500
# Training steps, each on a batch of windows drawn at random.
STEPS = 1_200
BATCH = 64
# Windows whose responses are worked out at once, few enough for a processor's cache.
AT_ONCE = 16
UNKNOWN = "und"

HAS_LETTER = regex.compile(r"\p{L}").search
IS_LETTER = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])


def _padded(data: bytes) -> np.ndarray:
    """The bytes of a text, filled up with zeros to whole windows; neighbouring windows share what a filter spans."""
    count = max(1, -(-(len(data) - WIDEST + 1) // PLACES))
    padded = np.zeros(PLACES * count + WIDEST - 1, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return padded


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], seed: int = 7) -> dict:
    """Fit the network to texts of known language; only their first windows are used.

    A third of the windows is cut short each time, so that short texts are learnt too.
    """
    names, labels = np.unique(languages, return_inverse=True)
    rows = np.stack([_padded(text.encode()[:WINDOW]) for text in texts])
    rng = np.random.default_rng(seed)
    total = sum(FILTERS.values())
    # Narrower filters are wide ones whose last bytes do not count.
    used = np.concatenate([np.repeat(np.arange(WIDEST)[:, None] < width, n, axis=1) for width, n in FILTERS.items()], axis=1)
    mask = np.repeat(used, EMBEDDING, axis=0).astype(np.float32)
    weights = {
        "bytes": rng.normal(0, 0.5, (256, EMBEDDING)), "filters": rng.normal(0, 0.3, (WIDEST * EMBEDDING, total)) * mask,
        "bias": np.zeros(total), "out": rng.normal(0, 0.3, (total, len(names))), "base": np.zeros(len(names)),
    }
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        chosen = rng.integers(len(rows), size=BATCH)
        x, y, each = rows[chosen], labels[chosen], np.arange(BATCH)
        for i in np.flatnonzero(rng.random(BATCH) < 1 / 3):
            x[i, rng.integers(8, WINDOW):] = 0
        spans = np.lib.stride_tricks.sliding_window_view(x, WIDEST, axis=1)
        seen = weights["bytes"][spans].reshape(BATCH, -1, WIDEST * EMBEDDING)
        response = seen @ weights["filters"]
        at = response.argmax(axis=1)
        top = np.take_along_axis(response, at[:, None], axis=1)[:, 0] + weights["bias"]
        hidden = np.maximum(top, 0)
        error = _softmax(hidden @ weights["out"] + weights["base"])
        error[each, y] -= 1
        error /= BATCH
        back = (error @ weights["out"].T) * (top > 0)
        # Only the span with the largest response has a gradient.
        best = seen[each[:, None], at]
        grads = {
            "out": hidden.T @ error, "base": error.sum(0), "bias": back.sum(0),
            "filters": np.einsum("nf,nfe->ef", back, best) * mask, "bytes": np.zeros_like(weights["bytes"]),
        }
        into = (back[:, :, None] * weights["filters"].T).reshape(-1, EMBEDDING)
        np.add.at(grads["bytes"], spans[each[:, None], at].reshape(-1), into)
        rate = 0.01 * (1 - (step - 1) / STEPS)
        for k, g in grads.items():  # Adam
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return weights | {"names": [str(x) for x in names]}


class Identifier:
    """Applies a trained network; responses to pairs of bytes are looked up instead of multiplied out."""

    def __init__(self, model: dict):
        self.model = model
        at = model["filters"].reshape(WIDEST, EMBEDDING, -1)
        single = [model["bytes"] @ at[i] for i in range(WIDEST)]
        self.pairs = [(single[i][:, None] + single[i + 1][None]).reshape(1 << 16, -1) for i in (0, 2)]
        # Kept between calls: fresh memory for each batch would cost more than the work in it.
        self.responses = np.empty((2, AT_ONCE * PLACES, self.pairs[0].shape[1]), np.float32)

    def _pooled(self, data: np.ndarray) -> np.ndarray:
        """Each filter's largest response in each window of the padded bytes."""
        pair = (data[:-1].astype(np.intp) << 8) | data[1:]
        response, more = self.responses[:, : len(pair) - 2]
        self.pairs[0].take(pair[:-2], axis=0, out=response, mode="clip")
        self.pairs[1].take(pair[2:], axis=0, out=more, mode="clip")
        response += more
        response = response.reshape(-1, PLACES, response.shape[1])
        places = PLACES
        while places > 1:
            places //= 2
            np.maximum(response[:, :places], response[:, places : 2 * places], out=response[:, :places])
        return response[:, 0] + self.model["bias"]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` with 0 for texts without a letter."""
        if not text or not HAS_LETTER(text):
            return UNKNOWN, 0.0
        data = _padded(text.encode())
        total, weight = 0.0, 0.0
        for start in range(0, len(data) - WIDEST + 1, AT_ONCE * PLACES):
            part = data[start : start + AT_ONCE * PLACES + WIDEST - 1]
            hidden = np.maximum(self._pooled(part), 0)
            letters = IS_LETTER[part[: 1 - WIDEST]].reshape(-1, PLACES).sum(axis=1) + 0.01
            total = total + letters @ _softmax(hidden @ self.model["out"] + self.model["base"])
            weight += letters.sum()
        best = int(np.argmax(total))
        return self.model["names"][best], min(1.0, float(total[best] / weight))


def training_texts(documents: DataFrame, per_language: int = TRAINING_TEXTS) -> list:
    """About ``per_language`` labelled texts of each language, chosen by hash, a window's length from anywhere in each."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    counts = labelled.groupBy("lang").count()
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - WINDOW + 1, F.lit(1))) + 1
    chosen = labelled.join(bounded_broadcast(materialize(counts)), "lang").where(chance * F.col("count") < per_language)
    return chosen.select("doc_id", "lang", F.substr("text", start, F.lit(WINDOW)).alias("text")).collect()


def fit(documents: DataFrame, per_language: int = TRAINING_TEXTS) -> dict | None:
    """Train on labelled ``documents`` (``doc_id, text, lang``); None if no text has a language."""
    rows = sorted(training_texts(documents, per_language))
    return train([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def identify(documents: DataFrame, model: dict | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of every text, all of it; without a model every language is ``und``.

    NULL, empty and letterless texts are ``und``.  Every row gets its own
    result, also where ids or texts repeat; other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[int, str | None], tuple]:
        if shared.value is None:
            return lambda doc_id, text: (doc_id, UNKNOWN, 0.0)
        identifier = Identifier(shared.value)
        return lambda doc_id, text: (doc_id, *identifier.predict(text))

    return map_rows(documents.select("doc_id", "text"), start, schema)


def fill_language(documents: DataFrame) -> DataFrame:
    """The documents that are in some language, ``lang`` filled in where it was NULL.

    The network learns from the labelled rows and predicts every text once;
    rows it finds in no language are dropped, other columns stay as they are.
    Without any labelled text there is no network to judge by: then only texts
    without a letter are dropped, and a NULL ``lang`` becomes ``und``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit(documents))

    @F.arrow_udf("string")
    def language(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        identifier = Identifier(shared.value) if shared.value else None

        def predict(text: str | None) -> str | None:
            return identifier.predict(text)[0] if identifier else UNKNOWN if HAS_LETTER(text or "") is None else None

        for texts in parts:
            yield pa.array((predict(text.as_py()) for text in texts), pa.string())

    # Marked so that Spark does not run it a second time for the filter.
    predicted = documents.withColumn("_predicted", language.asNondeterministic()("text"))
    kept = predicted.where(~F.col("_predicted").eqNullSafe(UNKNOWN))
    return kept.withColumn("lang", F.coalesce("lang", "_predicted", F.lit(UNKNOWN))).select(*documents.columns)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, kept from training to measure accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning only from labelled ones that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(documents.where(~is_held_out(F.col("doc_id"))))
    return identify(documents, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
