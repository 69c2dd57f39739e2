"""Language identification by error-correcting output codes.

Each language has a codeword of bits.  For every bit one binary classifier over
letter n-grams tells the languages with a one from those with a zero.  A text's
classifier outputs are compared with every codeword under a loss that counts a
confident mistake more than a doubtful one, and counts a bit less for languages
on which its classifier is unreliable.  The nearest codeword names the language,
also if single bits are wrong; a close second one marks the text as ambiguous.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.arrow_rows import map_values

UNDETERMINED = "und"

#: Size of the hashed n-gram space, and the lengths of the n-grams in bytes.
FEATURE_BITS = 13
GRAMS = (1, 2, 3, 4)

#: Labelled texts used for fitting, about so many of each language.  More texts do not change the cost of fitting.
TEXTS_PER_LANGUAGE = 800

#: Up to so many languages every split of them into two sets is a bit; beyond, bits are drawn at random.
EXHAUSTIVE_LANGUAGES = 6
RANDOM_BITS = 63

#: A text is ambiguous if the second language has at least this score.
AMBIGUOUS_SCORE = 0.2

BLOCK = 256
FRACTION = 32767
PASSES = 150
STEP = 30.0
SHRINK = 1e-6

_LETTER = regex.compile(r"\p{L}")
_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = np.arange(97, 123)


@dataclass
class Model:
    """Fitted classifiers: ``weights`` (features + 1, bits), ``code`` and ``trust`` (languages, bits)."""

    languages: list[str]
    weights: np.ndarray
    code: np.ndarray
    trust: np.ndarray


def codewords(languages: int) -> np.ndarray:
    """A code of +1 and -1 with one row per language and rows far apart."""
    if languages <= EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2, 2 ** (languages - 1)))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1).astype(np.float32)
    draw = np.random.default_rng(0)
    codes = [draw.choice([-1.0, 1.0], (languages, RANDOM_BITS)) for _ in range(50)]
    agreement = [(c @ c.T - 2 * RANDOM_BITS * np.eye(languages)).max() for c in codes]
    return codes[int(np.argmin(agreement))].astype(np.float32)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's n-gram features, a vector of length 1.

    Letters are lower-cased, everything else counts as a space, and spaces in a row as one.
    """
    folded = _FOLD[np.frombuffer(b" " + text.decode("utf-8", "replace").lower().encode("utf-8") + b" ", np.uint8)]
    folded = folded[np.r_[True, (folded[1:] != 32) | (folded[:-1] != 32)]].astype(np.uint32)
    found = []
    code = np.zeros(len(folded), np.uint32)
    for size in range(1, max(GRAMS) + 1):
        code = code[: len(folded) - size + 1] * np.uint32(257) + folded[size - 1 :]
        if size in GRAMS:
            found.append(((code + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS))
    counts = np.bincount(np.concatenate(found), minlength=1 << FEATURE_BITS)
    places = np.flatnonzero(counts)
    values = np.sqrt(counts[places]).astype(np.float32)
    return places.astype(np.uint16), values / np.linalg.norm(values)


def _dense(rows: list[tuple[np.ndarray, np.ndarray]], scale: int = 1, kind: type = np.float32) -> np.ndarray:
    table = np.zeros((len(rows), (1 << FEATURE_BITS) + 1), kind)
    table[:, -1] = 0.1 * scale
    for i, (places, values) in enumerate(rows):
        table[i, places] = values * scale
    return table


def train(languages: list[str], which: np.ndarray, blocks: list[np.ndarray]) -> Model:
    """Fit one classifier per bit by accelerated gradient descent.

    ``which`` says for each row the place of its language.  The rows' features come
    in blocks of 16-bit fractions, which are widened one block at a time.
    """

    def widened(block: np.ndarray) -> np.ndarray:
        wide = block.astype(np.float32)
        wide *= np.float32(1 / FRACTION)
        return wide

    code = codewords(len(languages))
    wanted = code[which]
    # Every language weighs the same, however many of its texts were drawn.
    share = (1 / np.bincount(which)[which] / len(languages)).astype(np.float32)[:, None]
    ends = np.cumsum([len(block) for block in blocks])
    parts = [slice(end - len(block), end) for end, block in zip(ends, blocks, strict=True)]
    weights = ahead = np.zeros(((1 << FEATURE_BITS) + 1, code.shape[1]), np.float32)
    for n in range(PASSES):
        total = SHRINK * ahead
        for part, block in zip(parts, blocks, strict=True):
            wide = widened(block)
            slope = -wanted[part] * share[part] / (1 + np.exp(np.clip(wanted[part] * (wide @ ahead), -50, 50)))
            total += wide.T @ slope
        moved = ahead - STEP * total
        ahead = moved + n / (n + 3) * (moved - weights)
        weights = moved
    right = np.concatenate([widened(block) @ weights for block in blocks]) * wanted > 0
    trust = np.stack([right[which == k].mean(axis=0) for k in range(len(languages))]) + 1e-3
    return Model(languages, weights, code, (trust / trust.sum(axis=1, keepdims=True)).astype(np.float32))


def labelled_sample(df: DataFrame, text: str, language: str, doc_id: str, per_language: int) -> DataFrame:
    """About ``per_language`` labelled texts with letters of each language, picked by a hash of their id."""
    labelled = df.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    # One count per language reaches the driver, so that no text has to be moved to meet its language's share.
    shares = [F.lit(x) for name, n in labelled.groupBy(language).count().collect() for x in (name, per_language / n)]
    if not shares:
        return labelled
    place = F.pmod(F.xxhash64(doc_id, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return labelled.where(place < F.element_at(F.create_map(*shares), F.col(language)))


def fit(
    df: DataFrame, text: str = "text", language: str = "lang", doc_id: str = "doc_id", per_language: int = TEXTS_PER_LANGUAGE
) -> Model:
    """Fit the bit classifiers on a bounded sample of labelled rows (see ``TEXTS_PER_LANGUAGE``).

    Rows without a text, a letter or a label are not used.  Without labelled rows
    the model knows no language and calls every text undetermined.
    """

    def run(texts: list[bytes | None]) -> dict[str, list]:
        found = [features(t) for t in texts]
        return {"places": [p.tobytes() for p, _ in found], "values": [v.tobytes() for _, v in found]}

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[str] = []
        blocks: list[np.ndarray] = []
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK).to_pydict()
                rows = zip(part["places"], part["values"], strict=True)
                found = [(np.frombuffer(p, np.uint16), np.frombuffer(v, np.float32)) for p, v in rows]
                names += part["language"]
                blocks.append(_dense(found, FRACTION, np.int16))
        if names:
            languages, which = np.unique(names, return_inverse=True)
            model = train(languages.tolist(), which, blocks)
            yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    sample = labelled_sample(df.select(doc_id, text, language), text, language, doc_id, per_language)
    measured = map_values(sample, [doc_id, language], text, "places BINARY, values BINARY", run)
    # The sample is bounded, so one task holds it; only the fitted weights reach the driver.
    together = measured.repartition(1).sortWithinPartitions(language, doc_id, "places", "values")
    fitted = together.select(F.col(language).alias("language"), "places", "values").mapInArrow(trained, "model BINARY").first()
    if fitted is None:
        none = codewords(0)
        return Model([], np.zeros(((1 << FEATURE_BITS) + 1, 1), np.float32), none, none)
    return pickle.loads(fitted.model)


def decode(model: Model, outputs: np.ndarray) -> np.ndarray:
    """Scores by text and language from classifier outputs: the smaller the weighted loss, the higher."""
    loss = np.logaddexp(0, -outputs[:, None, :] * model.code[None])
    distance = (loss * model.trust[None]).sum(axis=2) * model.code.shape[1]
    nearness = np.exp(distance.min(axis=1, keepdims=True) - distance)
    return nearness / nearness.sum(axis=1, keepdims=True)


def identify(df: DataFrame, model: Model, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep``, ``lang_pred``, ``score`` (0 to 1), ``second_lang`` and ``ambiguous``.

    The language is ``und`` with score 0 for a null text and one without letters.
    Equal scores go to the language that comes first in the alphabet.  Each whole
    text is used, and the result for a row depends on its text alone, so repeated
    rows get repeated answers and an empty table an empty one.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(texts: list[bytes | None]) -> dict[str, list]:
        known = shared.value
        out = {"lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts)}
        out |= {"second_lang": [None] * len(texts), "ambiguous": [False] * len(texts)}
        with_letters = [i for i, t in enumerate(texts) if t and _LETTER.search(t.decode("utf-8", "replace"))]
        if not with_letters or not known.languages:
            return out
        scores = decode(known, _dense([features(texts[i]) for i in with_letters]) @ known.weights)
        for i, row in zip(with_letters, scores, strict=True):
            order = np.argsort(-row, kind="stable")
            out["lang_pred"][i], out["score"][i] = known.languages[order[0]], float(row[order[0]])
            if len(order) > 1:
                out["second_lang"][i] = known.languages[order[1]]
                out["ambiguous"][i] = bool(row[order[1]] >= AMBIGUOUS_SCORE)
        return out

    return map_values(df, keep, text, "lang_pred STRING, score DOUBLE, second_lang STRING, ambiguous BOOLEAN", run)
