"""Log-likelihood of whole documents under a gated recurrent language model.

The vocabulary is every word of the training documents, however many.  The output
softmax is factored: from the text so far, the network predicts a word's class and then
the word within its class.  Classes are ranges of word frequency with about equal mass,
one for the end of a text, and one for words seen once or never.

The words of a class are the leaves of a tree with BRANCHES children a node, and each
choice of a child is a softmax that depends on the hidden state.  So probabilities add up
to one over the whole vocabulary without a sum over it.  The network reads the word
itself as well as its class.  Weights of words and of tree nodes lie in tables of fixed
size, at hashed places.

Counts are gathered over all training documents.  The network is trained in numpy by
truncated backpropagation, every training document once: each task trains on its own
documents, and the weights are averaged between rounds.  The hidden state is carried from
window to window, to the end of the document, however long it is.

Defined results: null, empty and blank texts are an end and nothing else.  Without
training documents every word is unknown.  Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.words import blank_separated, sums_by_text
from pitlane.session import shared_dir

#: Text bytes of a chunk of documents, and of the text whose words one task counts.
CHUNK_BYTES, COUNTS_BYTES = 8 << 20, 32 << 20

CLASSES, HIDDEN, WINDOW, LANES, ROUNDS = 64, 24, 32, 256, 2

#: Children of a tree node, and rows of the hashed weight tables.
BRANCHES, BUCKETS = 32, 1024

#: A token is its class plus this times its place in the class, counted from 1 (0: none).
PLACE = 128

#: Tokens whose words are predicted at a time, few enough for a processor's cache.
TOKENS = 2048

RARE, END = 0, 1

_END_HASH = np.uint64(1)


class Words:
    """The tokens of a chunk's documents, with the distinct ones in a fixed order."""

    def __init__(self, table: pa.Table, tasks: int):
        texts = table["text"].combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
        distinct, codes, lengths = blank_separated(texts, lower=True)
        hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False) if len(distinct) else np.zeros(0, np.uint64)
        hashes, which = np.unique(np.append(hashes, _END_HASH), return_inverse=True)
        self.lengths = lengths + 1
        self.codes = np.full(int(self.lengths.sum()), which[-1])
        ends = np.zeros(len(self.codes), bool)
        ends[np.cumsum(self.lengths) - 1] = True
        self.codes[~ends] = which[codes]
        self.ends = ends
        self.hashes = hashes
        self.task = (hashes % np.uint64(tasks)).astype(np.int64)
        order = np.argsort(self.task, kind="stable")
        own, starts = np.unique(self.task[order], return_index=True)
        self.by_task = dict(zip(own.tolist(), np.split(order, starts[1:]), strict=True))


def frequency_bin(counts: np.ndarray) -> np.ndarray:
    """Four bins for each doubling of the count."""
    return np.floor(4 * np.log2(np.maximum(counts, 1))).astype(np.int64)


def _counted(table: pa.Table) -> pa.Table:
    """Total counts of the words of one task, and their ranks among its words of the same
    frequency bin, told to every chunk; and their statistics."""
    hashes = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    distinct, codes = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(codes, np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])).astype(np.int64)
    known = totals[totals > 0]
    bins = np.bincount(frequency_bin(known), known, 256)
    words = np.flatnonzero((totals > 0) & (distinct != _END_HASH))
    words = words[np.argsort(frequency_bin(totals[words]), kind="stable")]
    members = np.bincount(frequency_bin(totals[words]), minlength=256)
    ranks = np.zeros(len(totals), np.uint32)
    ranks[words] = np.arange(len(words)) - np.repeat(np.cumsum(members) - members, members)
    cuts = np.cumsum([len(x) for x in hashes])[:-1]
    answers, places = np.split(totals[codes], cuts), np.split(ranks[codes], cuts)
    return pa.table({
        "chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()),
        "task": pa.array([*table["task"].to_pylist(), table["task"][0].as_py()], pa.int64()),
        "totals": pa.array([*(x.tobytes() for x in answers), None], pa.binary()),
        "ranks": pa.array([*(x.tobytes() for x in places), None], pa.binary()),
        "members": pa.array([*[None] * len(answers), members.tolist()], pa.list_(pa.int64())),
        "bins": pa.array([*[None] * len(answers), [*bins.tolist(), float(len(known)), float((known == 1).sum()), float((known == 2).sum())]], pa.list_(pa.float64()))})


class Vocabulary:
    """Word classes and the places of words in them, from the statistics of all counts.

    ``members`` has the number of words by task and frequency bin.
    """

    def __init__(self, bins: np.ndarray, distinct: float, once: float, twice: float, texts: float, members: np.ndarray):
        self.tokens, self.distinct = bins.sum(), distinct
        mass = bins.copy()
        mass[0] = 0  # words seen once are rare
        if texts > 1:
            mass[frequency_bin(np.array([texts]))[0]] -= texts  # the end has a class of its own
        before = np.cumsum(mass) - mass / 2
        self.class_of_bin = 2 + np.minimum((before / max(mass.sum(), 1) * (CLASSES - 2)).astype(np.int64), CLASSES - 3)
        self.mass = np.bincount(self.class_of_bin, np.maximum(mass, 0), CLASSES)
        self.mass[RARE], self.mass[END] = once, texts
        self.unseen = (once + 1) / (once + 2 * twice + 2)
        group, words = np.append(RARE, self.class_of_bin[1:]), members.sum(0)
        self.sizes = np.bincount(group, words, CLASSES + 1).astype(np.int64)
        below = np.cumsum(words) - words
        first = np.array([below[group == own].min() for own in group])  # bins of a class follow each other
        self.starts = below - first + np.cumsum(members, axis=0) - members

    def classes(self, counts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = np.where(counts <= 1, RARE, self.class_of_bin[frequency_bin(counts)])
        return np.where(ends, END, found).astype(np.uint8)

    def places(self, task: int, counts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Places of a task's words in their classes, from 1; 0 for words never seen."""
        return np.where(counts > 0, self.starts[task, frequency_bin(counts)] + ranks + 1, 0)

    def known_shares(self, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """log10-probability that a rare word is one seen once, or is not; 0 for other classes."""
        return np.where(classes == RARE, np.where(counts > 0, math.log10(1 - self.unseen) if self.unseen < 1 else 0.0, math.log10(self.unseen)), 0.0)


def _add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each value to its row of the table; rows may repeat.

    Two columns are added at a time, as the parts of a complex number: it halves the sums.
    """
    table, values = table.view(np.complex64), np.ascontiguousarray(values).view(np.complex64)
    places = np.arange(table.size).reshape(table.shape).take(rows, axis=0)
    np.add.at(table.reshape(-1), places.ravel(), values.ravel())


def _buckets(tokens: np.ndarray, seed: int) -> np.ndarray:
    mixed = (tokens.astype(np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(40)).astype(np.int64) % BUCKETS


class Network:
    """A gated recurrent network over words and their classes; all weights in one flat array.

    ``sizes`` has the number of words of each class.
    """

    shapes = {"inputs": (CLASSES + 1, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN), "output": (HIDDEN, CLASSES), "bias": (CLASSES,),
              "words": (BUCKETS, 3 * HIDDEN), "nodes": (BUCKETS, 2 * HIDDEN), "children": (BRANCHES, HIDDEN)}

    def __init__(self, flat: np.ndarray, sizes: np.ndarray | None = None):
        self.flat, at = flat, 0
        self.sizes = np.zeros(CLASSES + 1, np.int64) if sizes is None else sizes
        for name, shape in self.shapes.items():
            size = math.prod(shape)
            setattr(self, name, flat[at:at + size].reshape(shape))
            at += size

    @classmethod
    def new(cls, class_mass: np.ndarray, sizes: np.ndarray | None = None) -> Network:
        rng = np.random.default_rng(3)
        network = cls(rng.normal(0, 0.1, sum(math.prod(s) for s in cls.shapes.values())).astype(np.float32), sizes)
        network.output[:] *= 0.1
        network.bias[:] = np.log((class_mass + 1) / (class_mass + 1).sum())
        network.words[:] = 0
        network.nodes[:, :HIDDEN] += 1
        network.children[:] *= 0.1
        return network

    def read(self, before: np.ndarray) -> np.ndarray:
        """What the previous tokens put into the gates."""
        read = self.inputs.take(before % PLACE, axis=0)
        read += self.words.take(_buckets(before, 1), axis=0)
        read += self.words.take(_buckets(before, 2), axis=0)
        return read

    def step(self, hidden: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The next state from the previous one and the previous token."""
        gates = Gates(self, len(before))
        gates.hidden = hidden.T
        return gates.forward(self.read(before)[None], np.zeros((1, len(before)), bool))[None]

    def choices(self, hidden: np.ndarray, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """The choices that lead from the class of each token to its word, level by level.

        Each level has the tokens it concerns, their nodes, the children taken, the mixed
        states and the probabilities of all children.  Without learning, a child is as
        likely as its share of the node's words.
        """
        group, place = tokens % PLACE, tokens // PLACE - 1
        size, width, level = np.where(place >= 0, self.sizes[group], 0), 1, 0
        while len(at := np.flatnonzero(size > width)):
            node, child = np.divmod(place[at] // width, BRANCHES)
            filled = (size[at] / width - node * BRANCHES).astype(np.float32)
            share = filled - np.arange(BRANCHES, dtype=np.float32)[:, None]
            np.clip(share, 0, 1, out=share)
            node = _buckets((node * PLACE + group[at]) * 16 + level, 3)
            own = self.nodes.take(node, axis=0)
            mixed = hidden.take(at, axis=0) * own[:, :HIDDEN] + own[:, HIDDEN:]
            logits = self.children @ mixed.T
            np.clip(logits, -30, 30, out=logits)
            share *= np.exp(logits, out=logits)
            share /= share.sum(axis=0)
            yield at, node, child, mixed, share.T
            width, level = width * BRANCHES, level + 1

    def class_logits(self, hidden: np.ndarray) -> np.ndarray:
        """Unscaled log-probabilities of the next class, by class and state; the largest is 0."""
        logits = self.output.T @ hidden.T
        logits += self.bias[:, None]
        logits -= logits.max(axis=0)
        return logits

    def log_shares(self, hidden: np.ndarray) -> np.ndarray:
        """Log-probabilities of the next class."""
        logits = self.class_logits(hidden)
        logits -= np.log(np.exp(logits).sum(axis=0))
        return logits.T


class Gates:
    """The gates of a network while it reads a window of tokens in every lane.

    Arrays are by step, unit and lane.  The lanes of a unit lie side by side, so each
    operation of a step runs through memory in order, and no step allocates any.
    """

    def __init__(self, network: Network, lanes: int):
        self.network, self.hidden = network, np.zeros((HIDDEN, lanes), np.float32)
        self.read, self.carried, self.through = (np.zeros((WINDOW, 3 * HIDDEN, lanes), np.float32) for _ in range(3))
        self.gates = np.zeros((WINDOW, 2 * HIDDEN, lanes), np.float32)
        self.before, self.after, self.fresh = (np.zeros((WINDOW, HIDDEN, lanes), np.float32) for _ in range(3))

    def forward(self, read: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The states after each token, step by step, from what the network reads."""
        steps, hidden, weights = len(read), self.hidden, np.ascontiguousarray(self.network.state.T)
        starts = begins.any(axis=1).tolist()
        self.read[:steps] = read.transpose(0, 2, 1)
        for t in range(steps):
            x, u, gates, fresh, before, after = self.read[t], self.carried[t], self.gates[t], self.fresh[t], self.before[t], self.after[t]
            before[:] = hidden
            if starts[t]:
                before[:, begins[t]] = 0
            np.matmul(weights, before, out=u)
            np.add(x[:2 * HIDDEN], u[:2 * HIDDEN], out=gates)
            np.negative(gates, out=gates)
            np.exp(gates, out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            np.multiply(gates[HIDDEN:], u[2 * HIDDEN:], out=fresh)
            fresh += x[2 * HIDDEN:]
            np.tanh(fresh, out=fresh)
            np.subtract(before, fresh, out=after)
            after *= gates[:HIDDEN]
            after += fresh
            hidden = after
        self.hidden = hidden.copy()
        return self.after[:steps].transpose(0, 2, 1).reshape(-1, HIDDEN)

    def backward(self, into: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the state's weights and of what was read, from those of the states."""
        steps, starts, weights = len(begins), begins.any(axis=1).tolist(), self.network.state
        before, fresh, through = self.before[:steps], self.fresh[:steps], self.through[:steps]
        update, reset = self.gates[:steps, :HIDDEN], self.gates[:steps, HIDDEN:]
        into = np.ascontiguousarray(into.reshape(steps, -1, HIDDEN).transpose(0, 2, 1))
        rest = 1 - update
        to_update, to_fresh = (before - fresh) * update * rest, rest * (1 - fresh * fresh)
        to_reset = self.carried[:steps, 2 * HIDDEN:] * reset * (1 - reset)
        back, more = np.zeros_like(self.hidden), np.zeros_like(self.hidden)
        for t in range(steps - 1, -1, -1):
            back += into[t]
            slopes, own = through[t], into[t]  # the slope of the fresh state takes the place of the one it comes from
            np.multiply(back, to_update[t], out=slopes[:HIDDEN])
            np.multiply(back, to_fresh[t], out=own)
            np.multiply(own, to_reset[t], out=slopes[HIDDEN:2 * HIDDEN])
            np.multiply(own, reset[t], out=slopes[2 * HIDDEN:])
            np.matmul(weights, slopes, out=more)
            back *= update[t]
            back += more
            if starts[t]:
                back[:, begins[t]] = 0
        state = np.matmul(before, through.transpose(0, 2, 1)).sum(axis=0)
        through[:, 2 * HIDDEN:] = into
        return state, through.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)


def in_lanes(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences laid end to end in lanes of about equal length, which run side by side.

    Returns the tokens by step and lane (CLASSES where a lane has ended), which steps begin
    a sequence, and the flat position (lane by lane) at which each sequence starts.
    """
    lengths = [len(sequence) for sequence in sequences]
    lanes = min(LANES, -(-sum(lengths) // max(lengths)))  # no lane waits long for the longest sequence
    filled, places = [0] * lanes, [(0, 0)] * len(sequences)
    for k in sorted(range(len(sequences)), key=lambda k: -len(sequences[k])):
        lane = filled.index(min(filled))
        places[k] = lane, filled[lane]
        filled[lane] += len(sequences[k])
    steps = max(filled)
    classes, begins = np.full((lanes, steps), CLASSES, np.int64), np.zeros((lanes, steps), bool)
    for sequence, (lane, at) in zip(sequences, places, strict=True):
        classes[lane, at:at + len(sequence)] = sequence
        begins[lane, at] = True
    return classes.T.copy(), begins.T.copy(), np.array([lane * steps + at for lane, at in places])


def _previous(tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The token before each one; CLASSES where a sequence begins."""
    return np.where(begins, CLASSES, np.concatenate([np.full((1, tokens.shape[1]), CLASSES), tokens[:-1]]))


def _word_slopes(network: Network, slopes: Network, states: np.ndarray, tokens: np.ndarray, scale: np.float32) -> np.ndarray:
    """Slopes of the states by which tokens are predicted; those of the weights are added to ``slopes``."""
    target = tokens % PLACE
    real = np.flatnonzero(target < CLASSES)
    error = network.class_logits(states)
    np.exp(error, out=error)
    error *= scale / error.sum(axis=0)
    error[target[real], real] -= scale
    if len(real) < len(target):
        error[:, target == CLASSES] = 0
    slopes.output[:] += (error @ states).T
    slopes.bias[:] += error.sum(axis=1)
    into = error.T @ network.output.T
    for at, node, child, mixed, share in network.choices(states, tokens):
        share[np.arange(len(at)), child] -= 1
        share *= scale
        slopes.children[:] += share.T @ mixed
        d_mixed = share @ network.children
        into[at] += d_mixed * network.nodes.take(node, axis=0)[:, :HIDDEN]
        _add_rows(slopes.nodes, node, np.concatenate([d_mixed * states.take(at, axis=0), d_mixed], axis=1))
    return into


def train(network: Network, sequences: list[np.ndarray], pace: float = 0.004) -> None:
    """One pass over the sequences by truncated backpropagation, with Adam's step sizes."""
    tokens, begins, _ = in_lanes(sequences)
    previous, gates = _previous(tokens, begins), Gates(network, tokens.shape[1])
    slopes = Network(np.zeros_like(network.flat))
    mean, spread, change = (np.zeros_like(network.flat) for _ in range(3))
    for round_, start in enumerate(range(0, len(tokens), WINDOW), 1):
        part, before, begin = (x[start:start + WINDOW] for x in (tokens, previous, begins))
        part, seen = part.ravel(), before.ravel()
        slopes.flat[:] = 0
        states = gates.forward(network.read(before), begin)
        scale = np.float32(1 / max(1, np.count_nonzero(part % PLACE < CLASSES)))
        blocks = [slice(at, at + TOKENS) for at in range(0, len(part), TOKENS)]
        into = np.concatenate([_word_slopes(network, slopes, states[block], part[block], scale) for block in blocks])
        slopes.state[:], inputs = gates.backward(into, begin)
        for block in blocks:
            _add_rows(slopes.inputs, seen[block] % PLACE, inputs[block])
            for seed in (1, 2):
                _add_rows(slopes.words, _buckets(seen[block], seed), inputs[block])
        np.subtract(slopes.flat, mean, out=change)
        change *= 0.1
        mean += change
        np.square(slopes.flat, out=change)
        change -= spread
        change *= 0.01
        spread += change
        np.sqrt(spread, out=change)
        change *= 1 / math.sqrt(1 - 0.99 ** round_)
        change += 1e-8
        np.divide(mean, change, out=change)
        change *= pace / (1 - 0.9 ** round_)
        network.flat -= change


def class_scores(network: Network, sequences: list[np.ndarray]) -> np.ndarray:
    """log10-probability of each whole sequence: of its classes, and of the words within them."""
    tokens, begins, starts = in_lanes(sequences)
    steps, lanes = tokens.shape
    previous, gates, out = _previous(tokens, begins), Gates(network, lanes), np.zeros((steps, lanes))
    span = min(WINDOW, -(-TOKENS // lanes))
    for start in range(0, steps, span):
        part = tokens[start:start + span].ravel()
        states = gates.forward(network.read(previous[start:start + span]), begins[start:start + span])
        found = network.log_shares(states)[np.arange(len(part)), np.minimum(part % PLACE, CLASSES - 1)].astype(float)
        for at, _, child, _, share in network.choices(states, part):
            found[at] += np.log(share[np.arange(len(at)), child])
        out[start:start + span] = found.reshape(-1, lanes)
    total = np.concatenate([[0.0], np.cumsum(out.T.ravel())])
    return (total[starts + [len(s) for s in sequences]] - total[starts]) / math.log(10)


def score_documents(documents: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every document under a model learned from those where ``training`` holds.

    Returns the key, ``training``, ``n_tokens`` (words and the end), ``n_known``,
    ``train_tokens``, ``base_score`` (add-one smoothed word frequencies) and ``score``, both
    log10-probabilities of the text.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks, tasks = math.ceil(size / CHUNK_BYTES) or 1, math.ceil(size / COUNTS_BYTES) or 1
    by_chunk = documents.select(
        F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"),
        F.pmod(F.xxhash64(F.col(key), F.lit(2)), F.lit(chunks)).alias("chunk")).groupBy("chunk")

    def send_counts(table: pa.Table) -> pa.Table:
        words = Words(table, tasks)
        learned = np.repeat(table["training"].to_numpy(), words.lengths)
        counts = np.bincount(words.codes[learned], minlength=len(words.hashes)).astype(np.uint32)
        return pa.table({"chunk": [table["chunk"][0].as_py()] * len(words.by_task), "task": list(words.by_task),
                         "hashes": [words.hashes[at].tobytes() for at in words.by_task.values()],
                         "counts": [counts[at].tobytes() for at in words.by_task.values()]})

    counted = (by_chunk.applyInArrow(send_counts, "chunk long, task long, hashes binary, counts binary")
               .groupBy("task").applyInArrow(_counted, "chunk long, task long, totals binary, ranks binary, members array<long>, bins array<double>").checkpoint())
    texts = documents.where(training).count()
    sums = dict(counted.where("bins is not null").select(F.posexplode("bins")).groupBy("pos").agg(F.sum("col")).collect())
    sums = np.array([sums.get(k, 0.0) for k in range(259)])
    members = np.zeros((tasks, 256), np.int64)
    for task, own in counted.where("members is not null").select("task", "members").collect():
        members[task] = own
    vocabulary = Vocabulary(sums[:256], *sums[256:], texts, members)

    def encode(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = Words(table, tasks)
        totals, places = np.zeros(len(words.hashes), np.int64), np.zeros(len(words.hashes), np.uint32)
        for answer in answers.select(["task", "totals", "ranks"]).to_pylist():
            at, own = words.by_task[answer["task"]], np.frombuffer(answer["totals"], np.int64)
            totals[at], places[at] = own, vocabulary.places(answer["task"], own, np.frombuffer(answer["ranks"], np.uint32))
        places[words.hashes == _END_HASH] = 0
        counts = totals[words.codes]
        classes = vocabulary.classes(counts, words.ends)
        cuts = np.cumsum(words.lengths)[:-1]
        return pa.table({
            "id": table["id"], "training": table["training"], "n_tokens": words.lengths,
            "n_known": sums_by_text((counts > 0).astype(np.int64), words.lengths), "log_counts": sums_by_text(np.log10(counts + 1.0), words.lengths),
            "log_shares": sums_by_text(vocabulary.known_shares(counts, classes), words.lengths),
            "classes": pa.array([x.tobytes() for x in np.split(classes, cuts)], pa.binary()),
            "places": pa.array([x.tobytes() for x in np.split(places[words.codes], cuts)], pa.binary())})

    id_type = documents.schema[key].dataType.simpleString()
    encoded = by_chunk.cogroup(counted.where("totals is not null").groupBy("chunk")).applyInArrow(
        encode, f"id {id_type}, training boolean, n_tokens long, n_known long, log_counts double, log_shares double, classes binary, places binary")
    stored = f"{shared_dir(spark)}/tokens/{uuid.uuid4().hex}"
    encoded.write.option("compression", "zstd").parquet(stored)  # read in every round; a checkpoint would hold it uncompressed
    encoded = spark.read.schema(encoded.schema).parquet(stored)

    def sequences(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [np.frombuffer(x, np.uint8) + PLACE * np.frombuffer(y, np.uint32).astype(np.int64)
                for x, y in zip(batch["classes"].to_pylist(), batch["places"].to_pylist(), strict=True)]

    weights = Network.new(vocabulary.mass).flat
    for round_ in range(ROUNDS):
        def train_here(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            network, learned = Network(weights.copy(), vocabulary.sizes), 0
            for batch in batches:
                own = sequences(batch)
                if own:
                    train(network, own)
                    learned += sum(map(len, own))
            if learned:
                yield pa.record_batch({"weights": [network.flat.astype(np.float64)], "n": [float(learned)]})

        part = encoded.where(F.col("training") & (F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == round_)).select("classes", "places")
        trained = part.mapInArrow(train_here, "weights array<double>, n double")
        mean = trained.select("n", F.posexplode("weights")).groupBy("pos").agg(F.sum(F.col("col") * F.col("n")) / F.sum("n")).collect()
        if mean:  # as many rows as the network has weights
            weights = np.array([value for _, value in sorted(mean)], np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(weights, vocabulary.sizes)
        for batch in batches:
            if batch.num_rows:
                scores = class_scores(network, sequences(batch)) + batch["log_shares"].to_numpy()
                yield pa.record_batch([*(batch[name] for name in names), pa.array(scores)], [*names, "score"])

    names = ["id", "training", "n_tokens", "n_known", "log_counts"]
    scored = encoded.mapInArrow(score, f"id {id_type}, training boolean, n_tokens long, n_known long, log_counts double, score double")
    whole = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    return scored.select(
        F.col("id").alias(key), "training", "n_tokens", "n_known", F.lit(int(vocabulary.tokens)).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.lit(whole)).alias("base_score"), "score")
