"""Language identification with a small convolutional network over bytes.

Texts are cut into fixed-length windows of bytes. Filters of several widths
slide over a window, each filter keeps its highest response, and a softmax
layer turns these into language probabilities. A text's language follows from
the mean log-probabilities of all its windows. Training and inference are
numpy; the first layer looks at one byte at a time per filter column, so a
filter's response to a pair of bytes comes from a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.blocks import BLOCK_CHARS, cut, map_blocks

WINDOW = 512
WIDTHS = (2, 3, 4)
FILTERS = 8
LETTER = regex.compile(r"\p{L}")


def windows(texts: list[str], size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, and each window's text number.

    A text's bytes are dealt evenly to as few windows as hold them, so none is
    nearly empty; zero bytes fill the rest. Letter case is not kept."""
    data = [t.lower().encode() for t in texts]
    sizes = np.fromiter(map(len, data), dtype=np.int64, count=len(data))
    parts = np.maximum(1, -(-sizes // size))
    owner = np.repeat(np.arange(len(data)), parts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = sizes[owner] * number // parts[owner]
    length = sizes[owner] * (number + 1) // parts[owner] - start
    joined = np.frombuffer(b"".join(data) + bytes(size), dtype=np.uint8)
    at = (np.cumsum(sizes) - sizes)[owner] + start
    out = np.lib.stride_tricks.sliding_window_view(joined, size)[at]
    out[np.arange(size) >= length[:, None]] = 0
    return out, owner


@dataclass
class Network:
    """Weights: ``filters[w]`` has a row of filter values for each of the w
    bytes it covers and each byte value."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    shift: np.ndarray

    def tables(self) -> list[list[np.ndarray]]:
        """Responses to byte pairs (and a single last byte) for each width."""
        return [[(f[k][:, None] + f[k + 1][None]).reshape(-1, f.shape[2]) if k + 1 < len(f) else f[k]
                 for k in range(0, len(f), 2)] for f in self.filters]

    def pooled(self, data: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """The highest response of each filter in each window."""
        pairs = data[:, :-1].astype(np.int64) << 8 | data[:, 1:]
        out = []
        for width, table in zip(WIDTHS, tables, strict=True):
            stop = data.shape[1] - width + 1
            total = table[0].take(pairs[:, :stop], axis=0, mode="clip")
            for k, more in enumerate(table[1:], 1):
                source = pairs if len(more) > 256 else data
                total += more.take(source[:, 2 * k:2 * k + stop], axis=0, mode="clip")
            while total.shape[1] > 1:  # halves against each other
                half = (total.shape[1] + 1) // 2
                total = np.maximum(total[:, :half], total[:, -half:])
            out.append(total[:, 0])
        return np.concatenate(out, axis=1)

    def log_probabilities(self, data: np.ndarray) -> np.ndarray:
        """Of each language for each window."""
        tables, out = self.tables(), []
        for start in range(0, len(data), 32):
            hidden = np.maximum(self.pooled(data[start:start + 32], tables) + self.bias, 0)
            out.append(log_softmax(hidden @ self.dense + self.shift))
        return np.concatenate(out)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def train(texts: list[str], labels: list[str], *, window: int = 128, most: int = 15_000, epochs: int = 3, batch: int = 64,
          rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network with Adam on windows of the labelled texts.

    The windows are shorter than in use, so short texts are learned too; of
    all windows, a random ``most`` are used."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    data, owner = windows(texts, window)
    kept = rng.permutation(len(data))[:most]
    data, owner = data[kept], owner[kept]
    target = np.searchsorted(languages, labels)[owner]
    total = FILTERS * len(WIDTHS)
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    net = Network(languages, [small(w, 256, FILTERS) for w in WIDTHS], np.zeros(total, np.float32),
                  small(total, len(languages)), np.zeros(len(languages), np.float32))
    weights = [*net.filters, net.bias, net.dense, net.shift]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    # Rare languages count as much as common ones.
    balance = len(target) / (len(languages) * np.maximum(1, np.bincount(target, minlength=len(languages))))
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(data)), max(1, len(data) // batch)):
            grads = gradients(net, data[rows], target[rows], balance.astype(np.float32))
            step += 1
            for w, g, m, v in zip(weights, grads, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def gradients(net: Network, data: np.ndarray, target: np.ndarray, balance: np.ndarray) -> list[np.ndarray]:
    """Of the mean weighted cross-entropy, in the order of the weights."""
    rows = np.arange(len(data))
    pooled, places = [], []
    for f in net.filters:
        stop = data.shape[1] - len(f) + 1
        response = sum(f[k][data[:, k:k + stop]] for k in range(len(f)))
        places.append(response.argmax(axis=1))
        pooled.append(response.max(axis=1))
    sums = np.concatenate(pooled, axis=1) + net.bias
    hidden = np.maximum(sums, 0)
    error = np.exp(log_softmax(hidden @ net.dense + net.shift))
    error[rows, target] -= 1
    error *= balance[target, None] / len(data)
    back = (error @ net.dense.T) * (sums > 0)
    out = []
    for i, (f, place) in enumerate(zip(net.filters, places, strict=True)):
        grad, own = np.zeros_like(f), back[:, i * FILTERS:(i + 1) * FILTERS]
        for k in range(len(f)):  # only the byte under the highest response learns
            np.add.at(grad[k], (data[rows[:, None], place + k], np.arange(FILTERS)), own)
        out.append(grad)
    return [*out, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def learn(docs: DataFrame, labelled: Column | None = None, *, per_language: int = 300, text_col: str = "text",
          lang_col: str = "lang", id_col: str = "doc_id") -> Network:
    """Train on a bounded sample: about ``per_language`` rows of each language.

    Only rows for which ``labelled`` holds and that have a text and a language
    are used; the order of a hash of the id picks them, so a sample is even
    over the table and the same in every run."""
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    if labelled is not None:
        rows = rows.where(labelled)
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not counts:
        return Network([], [], *[np.zeros(0)] * 3)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) / 1_000_003
    sample = rows.where(place < share[F.col(lang_col)]).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    found = sample.limit(2 * per_language * len(counts)).collect()
    found = sorted(found, key=lambda r: (r.lang, r.text))
    return train([r.text for r in found], [r.lang for r in found])


def identify(docs: DataFrame, net: Network, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: id, ``lang_pred`` and ``score``.

    ``score`` is the probability of the chosen language. A null text and one
    without a letter are ``und`` with score 0. Other input columns are left
    out, repeated rows stay."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        return lambda block: {"id": block["id"], **predict(block["text"], net)}

    return map_blocks(rows, f"id {kind}, lang_pred string, score double", make).withColumnRenamed("id", id_col)


def with_language(docs: DataFrame, net: Network, lang_col: str = "lang") -> DataFrame:
    """The documents that have a language, with the columns they came with.

    A missing language is filled in with the network's answer. Each row is
    judged where it lies, so no text is moved. Rows whose ``text`` is null or
    has no letter are dropped; all others stay, also where the network has
    learned no language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in cut(batch, "text", BLOCK_CHARS):
                texts = [t or "" for t in block.column("text").to_pylist()]
                spoken = pa.array([bool(LETTER.search(t)) for t in texts], type=pa.bool_())
                if net.languages:
                    place = block.schema.get_field_index(lang_col)
                    named = pa.array(predict(texts, net)["lang_pred"], type=block.schema.field(place).type)
                    block = block.set_column(place, block.schema.field(place), pc.coalesce(block.column(place), named))
                yield block.filter(spoken)

    return docs.mapInArrow(run, docs.schema)


def predict(texts: list[str], net: Network) -> dict[str, list]:
    """``lang_pred`` and ``score`` of each text."""
    spoken = [i for i, t in enumerate(texts) if net.languages and LETTER.search(t)]
    names, scores = ["und"] * len(texts), [0.0] * len(texts)
    if spoken:
        data, owner = windows([texts[i] for i in spoken])
        mean = np.zeros((len(spoken), len(net.languages)))
        np.add.at(mean, owner, net.log_probabilities(data))
        chance = np.exp(log_softmax(mean / np.bincount(owner)[:, None]))
        for i, row in zip(spoken, chance, strict=True):
            names[i], scores[i] = net.languages[int(row.argmax())], float(row.max())
    return {"lang_pred": names, "score": scores}
