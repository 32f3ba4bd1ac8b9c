"""Log-likelihood of texts under a gated recurrent language model with word classes.

The state gives the odds of the next word's class, and then those of the word within
it. The commonest words and the end of a text are classes of their own. All others
share a class with words of similar counts, where a hash gives each one of
``GROUP_WORDS`` slots with its own input and output weights. Words in the same slot
divide its probability by their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm import blocks as block_store
from tallyrank.llm.blocks import Block, by_bucket, hash_buckets, pack_array, read_block, rows_of, text_blocks, unpack_array, with_answers
from tallyrank.llm.words import Texts, find_words, mix
from tallyrank.session import cut_lineage

END = np.uint64(0xE0F)  # stands for the end of a text among the hashes of words
SMOOTHING = 0.1
BINS = 48
COMMON_WORDS = 40
GROUP_WORDS = 64
CLASSES = BINS + COMMON_WORDS + 1
END_CODE = CLASSES - 1
STATE = 16
WINDOW = 32
GROUP_BLOCKS = 16
ROUNDS = 2
PARTS = 64
ADDED = [("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double")]
ANSWER = "block long, bucket long, payload binary, key long, types long, tokens long"
CLASS_ROW, WORD_ROW = -1, -2


class Vocabulary(NamedTuple):
    """What scoring needs of all training texts: totals, common words, tokens of each code."""

    tokens: int
    types: int
    common: np.ndarray  # hashes, ascending
    code_tokens: np.ndarray

    def codes(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code of each token (see ``class_of``) and log10 of its share of the code.

        Common words and the end have codes of their own. Others make up their slot in
        proportion to their count. Code 0 is the one unknown word.
        """
        own = np.minimum(np.searchsorted(self.common, words), max(0, len(self.common) - 1))
        is_common = self.common[own] == words if len(self.common) else np.zeros(len(words), bool)
        codes = np.where(is_common, BINS + own, np.where(counts > 0, CLASSES + word_slots(words, counts), 0))
        codes = np.where(words == END, END_CODE, codes).astype(np.int64)
        share = np.log10(np.maximum(counts, 1)) - np.log10(np.maximum(self.code_tokens, 1))[codes]
        return codes, np.where(counts > 0, share, 0.0)


def word_slots(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Slot of each word by its hash, numbered through the classes by count."""
    return count_bins(counts) * GROUP_WORDS + (mix(words) % np.uint64(GROUP_WORDS)).astype(np.int64)


def class_of(codes: np.ndarray, classes: int) -> np.ndarray:
    """Codes below ``classes`` are classes of one word; the others are the slots of the first classes, in order."""
    return np.where(codes < classes, codes, (codes - classes) // GROUP_WORDS)


def count_bins(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(counts.astype(float))[1], BINS - 1)  # 0 for 0, 1 for 1, 2 for 2 and 3, ...


class Model(NamedTuple):
    """Weights: input by code for both gates and the new state, then state to each, to classes, and to the slots of each class."""

    inputs: np.ndarray
    gates: np.ndarray
    fresh: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray
    within: np.ndarray
    within_bias: np.ndarray

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        n = self.fresh.shape[0]
        both = 1 / (1 + np.exp(-(x[:, : 2 * n] + h @ self.gates)))
        update, reset = both[:, :n], both[:, n:]
        new = np.tanh(x[:, 2 * n :] + (reset * h) @ self.fresh)
        return h + update * (new - h), update, reset, new

    def log_classes(self, h: np.ndarray) -> np.ndarray:
        logits = h @ self.outputs + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def in_groups(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each class with slots among ``codes``, the places of its tokens, and their slots in it."""
        places = np.flatnonzero(codes >= len(self.bias))
        group, slot = np.divmod(codes[places] - len(self.bias), GROUP_WORDS)
        order = np.argsort(group.astype(np.uint8), kind="stable")
        for g, at in by_bucket(group[order]):
            yield g, places[order[at]], slot[order[at]]

    def log_codes(self, h: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Log-probability of each code after the state in the same row."""
        found = chosen(h @ self.outputs + self.bias, class_of(codes, len(self.bias)))[0]
        for g, places, slot in self.in_groups(codes):
            found[places] += chosen(h[places] @ self.within[g] + self.within_bias[g], slot)[0]
        return found


def chosen(logits: np.ndarray, choice: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probability of each row's choice, then unscaled probabilities, in place of ``logits``, and their sums."""
    logits -= logits.max(axis=1, keepdims=True)
    own = logits[np.arange(len(choice)), choice]
    np.exp(logits, out=logits)
    sums = logits.sum(axis=1)
    return own - np.log(sums), logits, sums


def errors(logits: np.ndarray, choice: np.ndarray, total: int) -> tuple[float, np.ndarray]:
    """Loss of some of ``total`` tokens, and the gradient of the mean loss by their logits."""
    log, error, sums = chosen(logits, choice)
    error *= (1 / (sums * total))[:, None]
    error[np.arange(len(choice)), choice] -= 1 / total
    return -float(log.sum()), error


def new_model(classes: int, state: int = STATE, groups: int = 1) -> Model:
    """Random weights; the first ``groups`` classes have slots, whose inputs start as their class's."""
    rng = np.random.default_rng(0)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    inputs = 0.3 * draw(classes, 3 * state)
    weights = inputs, draw(state, 2 * state), draw(state, state), draw(state, classes), np.zeros(classes, np.float32)
    within = 0.3 * rng.normal(0, state**-0.5, (groups, state, GROUP_WORDS)).astype(np.float32)
    every = np.concatenate([inputs, np.repeat(inputs[:groups], GROUP_WORDS, axis=0)])
    return Model(every, *weights[1:], within, np.zeros((groups, GROUP_WORDS), np.float32))


def counted_model(code_tokens: np.ndarray, classes: int) -> Model:
    """A new model that gives each code about its share of all tokens, whatever comes before it."""
    slots = code_tokens[classes:].reshape(-1, GROUP_WORDS)
    model = new_model(classes, groups=len(slots))
    counts = code_tokens[:classes] + 0.5
    counts[: len(slots)] += slots.sum(axis=1)
    model.bias[:] = np.log(counts / counts.sum())
    model.within_bias[:] = np.log((slots + 0.5) / (slots + 0.5).sum(axis=1, keepdims=True))
    return model


def gradients(model: Model, before: np.ndarray, target: np.ndarray, h: np.ndarray, end: int) -> tuple[float, Model, np.ndarray]:
    """Mean loss of a window, its gradients, and the state after it.

    ``before`` and ``target`` are codes by (steps, streams); the state starts anew after ``end``.
    The gradient stops at the start of the window, the state comes from the one before.
    """
    steps, streams = target.shape
    kept = []
    for t in range(steps):
        alive = (before[t] != end).astype(h.dtype)[:, None]
        old = h * alive
        h, update, reset, new = model.step(model.inputs[before[t]], old)
        kept.append((alive, old, h, update, reset, new))
    grads = Model(*(np.zeros_like(w) for w in model))
    states, codes = np.concatenate([k[2] for k in kept]), target.ravel()
    total = len(codes)
    loss, error = errors(states @ model.outputs + model.bias, class_of(codes, len(model.bias)), total)
    grads.outputs[:] = states.T @ error
    grads.bias[:] = error.sum(axis=0)
    on_states = error @ model.outputs.T
    for g, places, slot in model.in_groups(codes):
        own = states[places]
        more, error = errors(own @ model.within[g] + model.within_bias[g], slot, total)
        loss += more
        grads.within[g] = own.T @ error
        grads.within_bias[g] = error.sum(axis=0)
        on_states[places] += error @ model.within[g].T
    on_states = on_states.reshape(steps, streams, -1)
    n = h.shape[1]
    back, on_inputs = np.zeros_like(h), np.empty((steps, streams, 3 * n), h.dtype)
    for t in range(steps - 1, -1, -1):
        alive, old, _, update, reset, new = kept[t]
        back = back + on_states[t]
        on_gates, on_new = on_inputs[t, :, : 2 * n], on_inputs[t, :, 2 * n :]
        on_new[:] = back * update * (1 - new * new)
        on_reset_state = on_new @ model.fresh.T
        on_gates[:, :n] = back * (new - old) * update * (1 - update)
        on_gates[:, n:] = on_reset_state * old * reset * (1 - reset)
        back = (back * (1 - update) + on_reset_state * reset + on_gates @ model.gates.T) * alive
    on_inputs = on_inputs.reshape(total, 3 * n)
    olds, resets = np.concatenate([k[1] for k in kept]), np.concatenate([k[4] for k in kept])
    grads.gates[:] = olds.T @ on_inputs[:, : 2 * n]
    grads.fresh[:] = (resets * olds).T @ on_inputs[:, 2 * n :]
    order = np.argsort(before.ravel().astype(np.uint16), kind="stable")
    given, first = np.unique(before.ravel()[order], return_index=True)
    grads.inputs[given] = np.add.reduceat(on_inputs[order], first, axis=0)
    return loss / total, grads, h


def train(tokens: np.ndarray, classes: int, end: int, streams: int = 256, epochs: int = 2, rate: float = 0.01, start: Model | None = None) -> Model:
    """Truncated backpropagation through time over texts in a row, each closed by ``end``; goes on from ``start`` if given."""
    model = Model(*(w.copy() for w in start or counted_model(np.bincount(tokens, minlength=classes + GROUP_WORDS), classes)))
    streams = max(1, min(streams, len(tokens) // (4 * WINDOW)))
    length = len(tokens) // streams
    rows = tokens[: length * streams].reshape(streams, length).T
    before = np.concatenate([np.full((1, streams), end), rows[:-1]])
    mean, square = ([np.zeros_like(w) for w in model] for _ in range(2))
    turn, turns = 0, epochs * max(1, length // WINDOW)
    for _ in range(epochs):
        h = np.zeros((streams, STATE), np.float32)
        for at in range(0, length - WINDOW + 1, WINDOW):
            _, grads, h = gradients(model, before[at : at + WINDOW], rows[at : at + WINDOW], h, end)
            turn += 1
            size = rate * (1 - turn / (turns + 1)) * (1 - 0.999**turn) ** 0.5 / (1 - 0.9**turn)
            for w, g, m, s in zip(model, grads, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= size * m / (np.sqrt(s) + 1e-8)
    return model


def text_scores(model: Model, codes: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """Natural log-probability of each text's codes; ``sizes`` are their numbers of tokens.

    All texts advance together, the longest first so that those still running stand in
    front. States pass from window to window until a text ends, however long it is.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, ordered = (np.cumsum(sizes) - sizes)[order], sizes[order]
    running = len(sizes) - np.searchsorted(ordered[::-1], np.arange(int(ordered[0]) if len(sizes) else 0), "right")
    h, total = np.zeros((len(sizes), STATE), np.float32), np.zeros(len(sizes))
    at = 0
    while at < len(running):
        stop = at + 1
        room = 200_000 - running[at]
        while stop < min(len(running), at + WINDOW) and room > 0:
            room -= running[stop]
            stop += 1
        states, rows = [], []
        for t in range(at, stop):
            n = running[t]
            before = codes[starts[:n] + t - 1] if t else np.full(n, end)
            h[:n] = now = model.step(model.inputs[before], h[:n])[0]
            states.append(now)
            rows.append(np.arange(n))
        rows = np.concatenate(rows)
        places = starts[rows] + np.repeat(np.arange(at, stop), running[at:stop])
        total += np.bincount(rows, model.log_codes(np.concatenate(states), codes[places]), len(sizes))
        at = stop
    out = np.zeros(len(sizes))
    out[order] = total
    return out


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's tokens, with the end of each text, and the number of each text's tokens."""
    words = find_words(Texts(0, block.data, block.edges))
    sizes = np.bincount(words.text, minlength=len(block.ids)) + 1
    tokens = np.full(int(sizes.sum()), END, np.uint64)
    tokens[np.arange(len(words.hash)) + words.text] = words.hash
    return tokens, sizes


def _own_words(tokens: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different tokens by bucket, the bucket of each, and the place of every token among them."""
    words, place = np.unique(tokens, return_inverse=True)
    buckets = hash_buckets(words, n)
    return words, buckets.astype(np.int64), place


def _ask(blocks: DataFrame, n: int) -> DataFrame:
    """Each block's different words with their number in its training texts, by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rest, texts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                table, block = read_block(rest, texts)
                tokens, sizes = _tokens(block)
                words, buckets, place = _own_words(tokens, n)
                training = np.repeat(table["training"].fill_null(False).to_numpy(), sizes)
                counts = np.bincount(place[training], minlength=len(words)).astype("<u4")
                yield rows_of([(number, b, words[at].tobytes(), counts[at].tobytes()) for b, at in by_bucket(buckets)], ["block", "bucket", "words", "counts"])

    return blocks.select("block", "rest", "texts").mapInArrow(run, "block long, bucket long, words binary, counts binary")


def _answer(group: pd.DataFrame) -> pd.DataFrame:
    """Total count of every block's words, and the bucket's share of the vocabulary's figures."""
    parts = [np.frombuffer(x, "<u8") for x in group["words"]]
    words, place = np.unique(np.concatenate(parts), return_inverse=True)
    counts = np.bincount(place, np.concatenate([np.frombuffer(x, "<u4") for x in group["counts"]]), len(words)).astype(np.int64)
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    replies = group[["block", "bucket"]].assign(payload=[pack_array(x) for x in np.split(counts[place], cuts)], key=0, types=0, tokens=0)
    # The end is never a common word: it has a class of its own, and a row of its own here.
    is_end = words == END
    top = np.argsort(np.where(is_end, 0, -counts), kind="stable")[:COMMON_WORDS]
    top = top[~is_end[top]]
    common = pd.DataFrame({"key": words[top].view(np.int64), "types": 1, "tokens": counts[top], "block": WORD_ROW})
    slots = np.where(is_end, BINS * GROUP_WORDS, word_slots(words, counts))
    types, tokens = np.bincount(slots), np.bincount(slots, counts).astype(np.int64)
    shares = pd.DataFrame({"key": np.arange(len(types)), "types": types, "tokens": tokens, "block": CLASS_ROW})
    extra = pd.concat([common[common["tokens"] > 0], shares[shares["tokens"] > 0]]).assign(bucket=0, payload=b"")
    return pd.concat([replies, extra])[["block", "bucket", "payload", "key", "types", "tokens"]]


def _vocabulary(answers: DataFrame) -> Vocabulary:
    slots = answers.where(F.col("block") == CLASS_ROW).groupBy("key").agg(F.sum("types").alias("types"), F.sum("tokens").alias("tokens")).toPandas()
    top = answers.where(F.col("block") == WORD_ROW).orderBy(F.desc("tokens"), "key").select("key", "tokens").limit(COMMON_WORDS).toPandas()
    of_slot = np.zeros(BINS * GROUP_WORDS + 1)
    of_slot[slots["key"].to_numpy(np.int64)] = slots["tokens"].to_numpy(float)
    common, counts = top["key"].to_numpy(np.int64).view(np.uint64), top["tokens"].to_numpy(np.int64)
    order = np.argsort(common)
    np.subtract.at(of_slot, word_slots(common, counts), counts)
    of_class = np.zeros(CLASSES)
    of_class[BINS : BINS + len(common)], of_class[END_CODE] = counts[order], of_slot[-1]
    return Vocabulary(int(slots["tokens"].sum()), int(slots["types"].sum()), common[order], np.concatenate([of_class, of_slot[:-1]]))


def _counted(block: Block, answers: list, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a block, the total count of each, and the texts' sizes."""
    tokens, sizes = _tokens(block)
    words, _, place = _own_words(tokens, n)
    replies = [unpack_array(a["payload"], "<i8") for a in sorted(answers, key=lambda a: a["bucket"])]
    return tokens, np.concatenate(replies)[place] if len(words) else np.zeros(0, np.int64), sizes


def _coded(joined: DataFrame, n: int, vocabulary: Vocabulary) -> DataFrame:
    """``(block, rest, codes)``: the code of every token of a block, and its other columns with the figures from counts.

    ``rest`` gains ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and, under ``score``,
    the part of it that words have within their codes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rest, texts, answers in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                table, block = read_block(rest, texts)
                tokens, counts, sizes = _counted(block, answers, n)
                codes, share = vocabulary.codes(tokens, counts)
                edges = np.cumsum(sizes) - sizes
                base = np.log10((counts + SMOOTHING) / (vocabulary.tokens + SMOOTHING * (vocabulary.types + 1)))
                known, base, share = (np.add.reduceat(x, edges) for x in ((counts > 0).astype(np.int64), base, share))
                total = np.full(len(sizes), vocabulary.tokens, np.int64)
                for (name, _), values in zip(ADDED, [sizes.astype(np.int64), known, total, base, share], strict=True):
                    table = table.append_column(name, pa.array(values))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema) as stream:
                    stream.write_table(table.combine_chunks())
                yield rows_of([(number, sink.getvalue().to_pybytes(), pack_array(codes.astype("<u2")))], ["block", "rest", "codes"])

    return joined.select("block", "rest", "texts", "answers").mapInArrow(run, "block long, rest binary, codes binary")


def _training_codes(rest: bytes, codes: bytes) -> np.ndarray:
    table = pa.ipc.open_stream(rest).read_all()
    training = np.repeat(table["training"].fill_null(False).to_numpy(), table["n_tokens"].to_numpy())
    return unpack_array(codes, "<u2")[training]


def _in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of all batches, up to ``GROUP_BLOCKS`` at a time."""
    waiting = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            waiting.append(row)
            if len(waiting) == GROUP_BLOCKS:
                yield waiting
                waiting = []
    if waiting:
        yield waiting


def _improved(model: Model, coded: DataFrame, rate: float) -> Model:
    """The mean of the models that each task reaches from ``model`` on its own training texts, weighed by their tokens.

    Tasks return their weights in parts that are added up apart, so only one model
    reaches the driver, however many blocks there are.
    """
    shared = coded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = shared.value, 0
        for rows in _in_groups(batches):
            tokens = np.concatenate([_training_codes(*row) for row in rows]).astype(np.int64)
            if len(tokens):
                own, seen = train(tokens, CLASSES, END_CODE, epochs=1, rate=rate, start=own), seen + len(tokens)
        if seen:
            flat = np.concatenate([w.ravel() for w in own])
            yield rows_of([(k, float(seen), part.tobytes()) for k, part in enumerate(np.array_split(flat, PARTS))], ["part", "tokens", "weights"])

    def mean(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(w, np.float32) * np.float64(n) for w, n in zip(group["weights"], group["tokens"], strict=True))
        return pd.DataFrame({"part": group["part"][:1], "weights": [(total / group["tokens"].sum()).astype(np.float32).tobytes()]})

    parts = coded.select("rest", "codes").mapInArrow(run, "part long, tokens double, weights binary")
    means = parts.groupBy("part").applyInPandas(mean, "part long, weights binary").toPandas()
    if not len(means):
        return model
    flat = np.frombuffer(b"".join(means.sort_values("part")["weights"]), np.float32)
    pieces = np.split(flat, np.cumsum([w.size for w in model])[:-1])
    return Model(*(piece.reshape(w.shape) for piece, w in zip(pieces, model, strict=True)))


def score(docs: DataFrame, sample_blocks: int = 8) -> DataFrame:
    """Likelihood of every whole text under a model of the rows where ``training`` is true.

    Returns the columns of ``docs`` but ``text``, with ``n_tokens`` (words and one end),
    ``n_known`` (tokens that training texts have), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word counts) and ``score`` (by the recurrent model). Null
    texts are empty; a null ``training`` is false.

    The recurrent weights start from a fit on ``sample_blocks`` blocks of two megabytes.
    Then all training texts improve them where they are stored: each block takes part in
    one of the ``ROUNDS``, and after each the tasks' weights are averaged.
    """
    spark = docs.sparkSession
    docs = docs.drop(*(name for name, _ in ADDED)).withColumn("doc_id", F.col("doc_id").cast("long"))
    blocks = cut_lineage(text_blocks(docs))
    size = blocks.agg(F.sum("size")).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // (32 * block_store.BLOCK_BYTES)))
    answers = cut_lineage(_ask(blocks, n).groupBy("bucket").applyInPandas(_answer, ANSWER))
    vocabulary = _vocabulary(answers)
    replies = answers.where("block >= 0").select("block", "bucket", "payload", F.lit(0).alias("kind"))
    coded = cut_lineage(_coded(with_answers(blocks, replies), n, vocabulary))
    chosen = [row["block"] for row in coded.select("block").orderBy(F.xxhash64("block")).limit(sample_blocks).collect()]
    few = coded.where(F.col("block").isin(chosen)).select("rest", "codes").collect()
    sample = np.concatenate([np.zeros(0, np.int64), *(_training_codes(*row) for row in few)])
    model = train(sample, CLASSES, END_CODE, start=counted_model(vocabulary.code_tokens, CLASSES))
    for turn in range(ROUNDS):
        model = _improved(model, coded.where(F.pmod(F.xxhash64("block"), F.lit(ROUNDS)) == turn), 0.01 / (turn + 1))
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _in_groups(batches):
            yield from _scored(rows, shared.value)

    rest = docs.drop("text").schema
    for name, kind in ADDED:
        rest = rest.add(name, kind)
    return coded.select("rest", "codes").mapInArrow(run, rest)


def _scored(rows: list[tuple], model: Model) -> Iterator[pa.RecordBatch]:
    """Score the texts of some blocks together."""
    tables = [pa.ipc.open_stream(rest).read_all() for rest, _ in rows]
    codes = np.concatenate([unpack_array(x, "<u2") for _, x in rows]).astype(np.int16)
    scores = text_scores(model, codes, np.concatenate([t["n_tokens"].to_numpy() for t in tables]), END_CODE) / np.log(10)
    at = 0
    for table in tables:
        total = scores[at : at + len(table)] + table["score"].to_numpy()
        at += len(table)
        yield from table.set_column(table.schema.get_field_index("score"), "score", pa.array(total)).to_batches()
