"""A classifier of toxic text: a support vector machine on a subsequence string kernel.

Words are compared by the letter sequences that occur in both, with gaps, so an
insult is known again with other endings or with characters put between its
letters.  Sentences are compared by their words.  The machine learns from labelled
sentences, which it sees through their likeness to a number of landmark words
(the Nyström method).  Only whole texts carry labels: every sentence of a clean
text is clean, and of a toxic text the sentence that looks most toxic so far is
taken for the toxic one, in a few rounds.  A text is as toxic as its worst sentence.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialmart.llm.text import Words, append_columns, map_texts, offsets, ragged, run_sums

#: Letters in a subsequence, the most that it may span, and its loss of weight for each gap.
LETTERS, SPAN, DECAY = 4, 7, 0.5
#: Landmark words at most.
LANDMARKS = 300
#: Labelled texts used at most, of either label, and sentences of each.
SAMPLE_TEXTS, SAMPLE_SENTENCES = 2_000, 32
#: Most words taken for one sentence.
SENTENCE_WORDS = 32
ROUNDS = 4
#: How much worse it is to take a clean text for toxic than to miss a toxic one.
FALSE_ALARM = 3
#: How fast the likelihood turns at the threshold.
SLOPE = 4.0
#: Weights of subsequences are kept by hash in a table of this many bits.
TABLE_BITS = 20
#: Weight of the errors against the size of the weights.
COST = 1.0

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PATTERNS = [(0, *rest) for rest in combinations(range(1, SPAN), LETTERS - 1)]
#: Words whose subsequences are held at once.
WORDS_AT_ONCE = 10_000
#: Single letters in a row that are read as one word.
SPELLED = 4


def subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gapped subsequences of words in lower case, with a mark at either end:
    word, table place and weight of each.  A word's squared weights sum to 1."""
    bare = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]", "")
    sizes = pc.utf8_length(bare).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    text = "^" + "$^".join(bare.to_pylist()) + "$" if len(bare) else ""
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    steps = []
    for k in range(LETTERS):
        letters = letters * MULTIPLIER + np.uint64(k)
        steps.append(letters ^ (letters >> np.uint64(29)))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = offsets(sizes)[1:][owner] - np.arange(len(owner))
    rows, places, weights = [], [], []
    for pattern in PATTERNS:
        at = np.flatnonzero(left > pattern[-1])
        mixed = sum(steps[k][at + gap] for k, gap in enumerate(pattern)) * MULTIPLIER
        rows.append(owner[at])
        places.append((mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int32))
        weights.append(np.full(len(at), DECAY ** (pattern[-1] + 1 - LETTERS)))
    row, place, weight = (np.concatenate(x) for x in (rows, places, weights))
    length = np.sqrt(np.bincount(row, weight ** 2, len(sizes)))
    return row, place, weight / np.maximum(length, 1e-9)[row]


def kernel(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Likeness (0 to 1) of each word to each landmark."""
    known = np.full(1 << TABLE_BITS, -1)
    row, place, weight = subsequences(landmarks)
    places, at = np.unique(place, return_inverse=True)
    known[places] = np.arange(len(places))
    table = np.zeros((len(places), len(landmarks)), np.float32)
    np.add.at(table, (at, row), weight)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for first in range(0, len(words), 500):
        row, place, weight = subsequences(words.slice(first, 500))
        inside = known[place] >= 0
        row, place, weight = row[inside], known[place[inside]], weight[inside].astype(np.float32)
        order = np.argsort(row, kind="stable")
        found, starts = np.unique(row[order], return_index=True)
        if len(found):
            out[first + found] = np.add.reduceat(table[place[order]] * weight[order, None], starts)
    return out


class Sentences:
    """The sentences of a batch of texts: ``codes`` of their words in ``vocabulary``,
    end to end, the ``words`` in each, and the number of sentences in each text.

    Letters that stand alone in a row are read as one word, at the place of the first.
    A word that is said again at once counts once.
    """

    def __init__(self, texts: pa.Array):
        found = Words(texts)
        vocabulary, codes, counts = found.vocabulary, found.codes, found.counts
        row = np.repeat(np.arange(len(counts)), counts)
        single = (pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False) == 1)[codes]
        change = np.diff(np.concatenate([[False], single, [False]]).astype(np.int8))
        first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        long = (last - first >= SPELLED) & (row[first] == row[np.maximum(last, 1) - 1]) if len(first) else first > 0
        if long.any():
            letters = vocabulary.to_pylist()
            joined = ["".join(letters[c] for c in codes[a:b]) for a, b in zip(first[long], last[long])]
            codes = codes.copy()
            codes[first[long]] = np.arange(len(joined)) + len(vocabulary)
            vocabulary = pa.concat_arrays([vocabulary, pa.array(joined, vocabulary.type)])
        ends = pc.match_substring_regex(vocabulary, "[.!?][^\\pL\\pN]*$").to_numpy(zero_copy_only=False)[codes]
        again = np.zeros(len(codes), bool)
        again[1:] = (codes[1:] == codes[:-1]) & (row[1:] == row[:-1])
        codes, row, ends = codes[~again], row[~again], ends[~again]
        counts = np.bincount(row, minlength=len(counts))
        place = ragged(np.zeros(len(counts), np.int64), counts)
        starts = np.ones(len(codes), bool)
        starts[1:] = ends[:-1] | (place[1:] % SENTENCE_WORDS == 0)
        self.vocabulary, self.codes = vocabulary, codes
        at = np.flatnonzero(starts)
        self.words = np.diff(at, append=len(codes))
        self.counts = np.bincount(row[at], minlength=len(counts)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each subsequence, and the sum of weights from which a sentence is toxic."""

    weights: np.ndarray
    threshold: float


def worst_sentences(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The highest sum of word weights in a sentence of each text, at least 0."""
    found = Sentences(texts)
    words = np.zeros(len(found.vocabulary))
    for first in range(0, len(words), WORDS_AT_ONCE):
        row, place, weight = subsequences(found.vocabulary.slice(first, WORDS_AT_ONCE))
        part = words[first:first + WORDS_AT_ONCE]
        part += np.bincount(row, weight * weights[place], len(part))
    sums = run_sums(words[found.codes], found.words)
    worst = np.zeros(len(texts))
    np.maximum.at(worst, np.repeat(np.arange(len(texts)), found.counts), sums)
    return worst


def train_machine(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton's steps, learned
    from the toxic and the clean rows, which weigh the same.  The last weight, of a
    constant, is hardly held down."""
    sign = np.where(toxic, 1, -1).astype(x.dtype)
    rows = (toxic.sum() + clean.sum()) / 2
    share = (COST * rows * (toxic / max(toxic.sum(), 1) + clean / max(clean.sum(), 1))).astype(x.dtype)
    penalty = np.full(x.shape[1], 1.0)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    errors = lambda v: np.maximum(1 - sign * (x @ v.astype(x.dtype)), 0)
    loss = lambda v: (penalty * v * v).sum() + (share * errors(v) ** 2).sum(dtype=float)
    for _ in range(20):
        inside = np.flatnonzero(errors(w) * share)
        square, wanted = np.diag(penalty), np.zeros(len(w))
        for first in range(0, len(inside), 1 << 14):
            at = inside[first:first + (1 << 14)]
            part = x[at] * share[at, None]
            square += part.T @ x[at]
            wanted += part.T @ sign[at]
        wanted = np.linalg.solve(square, wanted)
        step = 1.0
        while step > 1e-3 and loss(w + step * (wanted - w)) > loss(w):
            step /= 2
        moved = step * (wanted - w)
        w = w + moved
        if np.abs(moved).max() < 1e-6:
            break
    return w


def pick_landmarks(codes: np.ndarray, texts: np.ndarray, toxic: np.ndarray, kinds: int) -> np.ndarray:
    """Words to compare with: half are those whose texts are toxic most clearly more
    often than others, the rest are the commonest words."""
    text, word = np.unique(np.stack([texts, codes]), axis=1)
    bad, good = (np.bincount(word[toxic[text] == side], minlength=kinds) for side in (True, False))
    rate = max(toxic.mean(), 1e-9)
    clear = (bad - rate * (bad + good)) / np.sqrt(rate * (bad + good) + 1)
    telling = np.argsort(-clear, kind="stable")[:LANDMARKS // 2]
    common = np.argsort(-(bad + good), kind="stable")
    return np.concatenate([telling, common[~np.isin(common, telling)][:LANDMARKS - len(telling)]])


def learn(texts: np.ndarray, sentences: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Weights of subsequences, learned from sentences, each of a numbered text;
    ``toxic`` tells of each text whether one of its sentences is."""
    words = Words(sentences)
    owner = np.repeat(np.arange(len(sentences)), words.counts)
    chosen = pick_landmarks(words.codes, texts[owner], toxic, len(words.vocabulary))
    landmarks = words.vocabulary.take(pa.array(chosen))
    between = kernel(landmarks, landmarks).astype(float)
    values, vectors = np.linalg.eigh((between + between.T) / 2)
    values, vectors = values[values > 1e-3], vectors[:, values > 1e-3]
    to_features = (vectors / np.sqrt(values)).astype(np.float32)
    rows = np.zeros((len(sentences), to_features.shape[1] + 1), np.float32)
    rows[:, -1] = 1
    order = np.argsort(words.codes, kind="stable")  # words part by part, as all their features take much room
    ends = np.searchsorted(words.codes[order], np.arange(0, len(words.vocabulary) + WORDS_AT_ONCE, WORDS_AT_ONCE))
    for part, (a, b) in enumerate(zip(ends, ends[1:])):
        of_words = kernel(words.vocabulary.slice(part * WORDS_AT_ONCE, WORDS_AT_ONCE), landmarks) @ to_features
        for first in range(a, b, 1 << 14):
            at = order[first:min(first + (1 << 14), b)]
            at = at[np.argsort(owner[at], kind="stable")]
            inside, starts = np.unique(owner[at], return_index=True)
            rows[inside, :-1] += np.add.reduceat(of_words[words.codes[at] - part * WORDS_AT_ONCE], starts)
    clean = ~toxic[texts]
    taken = toxic[texts].copy()  # at first, every sentence of a toxic text
    for _ in range(ROUNDS):
        weights = train_machine(rows, taken, clean)
        margins = rows @ weights.astype(np.float32)
        best = np.full(len(toxic), -np.inf)
        np.maximum.at(best, texts, margins)
        taken = ~clean & (margins >= np.minimum(best[texts], 1.0))
    table = np.zeros(1 << TABLE_BITS)
    row, place, weight = subsequences(landmarks)
    np.add.at(table, place, weight * (to_features @ weights[:-1])[row])
    return table.astype(np.float32)


def part_best(worst: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold that parts texts best by their worst sentences, in the middle of
    the widest gap where several do."""
    order = np.argsort(worst, kind="stable")
    missed = np.cumsum(toxic[order]) / max(toxic.sum(), 1)
    alarms = 1 - np.cumsum(~toxic[order]) / max((~toxic).sum(), 1)
    wrong, gaps = missed + FALSE_ALARM * alarms, np.diff(worst[order], append=worst.max() + 2)
    wrong[gaps < 1e-9] = np.inf
    fitting = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    place = fitting[np.argmax(gaps[fitting])]
    return float(worst[order[place]] + gaps[place] / 2)


def sample_texts(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """At most ``SAMPLE_TEXTS`` labelled ids of either label, ``id`` and ``toxic``: the
    first by the hash of the id.  Rows without an id or a label are passed over."""
    known = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull()).select(
        F.col(id_column).alias("id"), (F.col(label_column) > 0).alias("toxic"))
    first = [known.where(F.col("toxic") == side).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_TEXTS)
             for side in (True, False)]
    return first[0].union(first[1])


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "toxic") -> ToxicityModel | None:
    """A model learned from a bounded sample of the labelled texts, or None unless
    it holds texts of both labels."""
    sample = sample_texts(labels, id_column, label_column)
    known = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
             .join(F.broadcast(sample), "id"))  # bounded by SAMPLE_TEXTS
    schema = T.StructType.fromDDL("text long, toxic boolean, sentence string")

    def cut(rows: pa.RecordBatch, texts: pa.Array) -> list:
        found = Sentences(texts)
        words, ends = found.vocabulary.to_pylist(), offsets(found.words)
        text = np.repeat(np.arange(len(texts)), found.counts)
        joined = [" ".join([words[c] for c in found.codes[a:b]]) for a, b in zip(ends, ends[1:])]
        return [rows.column("key").take(pa.array(text)), rows.column("toxic").take(pa.array(text)),
                pa.array(joined, pa.string())]

    sentences = map_texts(known.withColumn("key", F.xxhash64("id", "text")), "text", schema, lambda: cut)
    place = F.row_number().over(Window.partitionBy("text").orderBy(F.xxhash64("sentence"), "sentence"))
    sentences = sentences.distinct().withColumn("place", place).where(F.col("place") <= SAMPLE_SENTENCES)

    def train(batches):
        rows = pa.Table.from_batches(list(batches), schema=pa.schema(
            [("text", pa.int64()), ("toxic", pa.bool_()), ("sentence", pa.string())]))
        rows = rows.sort_by([("text", "ascending"), ("sentence", "ascending")]).combine_chunks()
        if not len(rows):
            return
        texts, owner = np.unique(rows.column("text").to_numpy(), return_inverse=True)
        toxic = np.zeros(len(texts), bool)
        toxic[owner] = rows.column("toxic").to_numpy()
        if toxic.all() or not toxic.any():
            return
        yield pa.RecordBatch.from_arrays(
            [pa.array([learn(owner, rows.column("sentence").chunk(0), toxic).tobytes()])], names=["weights"])

    trained = sentences.select("text", "toxic", "sentence").repartition(1).mapInArrow(train, "weights binary").collect()
    if not trained:
        return None
    weights = np.frombuffer(trained[0].weights, np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 4 MB whatever the corpus
    worst = append_columns(known, "text", [T.StructField("worst", T.DoubleType())],
                           lambda: lambda texts: [pa.array(worst_sentences(texts, shared.value))])
    known_worst = worst.groupBy("id").agg(F.max("worst").alias("worst"), F.max("toxic").alias("toxic")).collect()
    return ToxicityModel(weights, part_best(*(np.array([r[c] for r in known_worst]) for c in ("worst", "toxic"))))


def score_texts(texts: pa.Array, model: ToxicityModel) -> list[pa.Array]:
    beyond = worst_sentences(texts, model.weights) - model.threshold
    return [pa.array(1 / (1 + np.exp(-np.clip(SLOPE * beyond, -30, 30))))]


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_column: str = "text") -> DataFrame:
    """Add ``score``, the likelihood (0 to 1) that a text is toxic.

    Whole texts are scored, and repeated rows alike.  Null and empty texts get the
    score of a text without insults; without a model every score is 0.  Another
    column named ``score`` is replaced.  An empty table stays empty.
    """
    if model is None:
        others = [f"`{c}`" for c in docs.columns if c.lower() != "score" or c == text_column]
        return docs.select(*others, F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB whatever the corpus
    return append_columns(docs, text_column, [T.StructField("score", T.DoubleType())],
                          lambda: partial(score_texts, model=shared.value))
