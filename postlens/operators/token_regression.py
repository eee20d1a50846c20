"""Multinomial logistic regression over token counts, its weights spread over the executors.

The fit minimises the mean log loss of the texts plus ``reg_param / 2`` times
the sum of all squared weights; biases, the weights of a token ``""`` that
every text has once, are free. It is found by L-BFGS. Texts and tokens both
lie in parts. In each pass the token parts send every text part the weights
of its own tokens and get the gradients back. The vectors that L-BFGS
remembers stay with their tokens: it needs only their inner products, so the
driver sees at most 1,681 numbers per token part and pass, however many
tokens there are.

Weights are scaled by the curvature of the loss at the start. Rare and
frequent tokens then bend it alike, which takes far fewer passes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, sqrt
from zlib import crc32

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tokens in a part of the texts: some tens of MB in a task.
PART_TOKENS = 500_000
# Steps that L-BFGS remembers.
MEMORY = 20
# Passes between two checkpoints, which keep the lineage short.
CHECKPOINT_PASSES = 10
# Length of the scaled gradient at which the weights have settled, to less than a milli-logit.
TOLERANCE = 1e-5


@dataclass
class Texts:
    """Token counts of a part's texts, listed by text; its tokens are numbered by token part, then name."""

    labels: np.ndarray
    starts: np.ndarray
    token: np.ndarray
    count: np.ndarray


@dataclass
class Tokens:
    """The weights of a part's tokens, and what L-BFGS remembers of them.

    ``places`` has the tokens of each text part. ``past`` has the last steps,
    then the gradient's change in each, then the gradient.
    """

    names: list[str]
    places: dict[int, np.ndarray]
    scale: np.ndarray
    penalty: np.ndarray
    weights: np.ndarray
    past: np.ndarray
    loss: float = 0.0


def _read_texts(part: int, rows: Iterable, token_parts: int) -> Iterator[tuple]:
    """The part's texts, and for each token part their tokens with the sums of squared counts."""
    labels, counts = [], []
    for label, words in rows:
        labels.append(label)
        counts.append(Counter(["", *words]))
    if not labels:
        return
    names = sorted((crc32(t.encode()) % token_parts, t) for t in set().union(*counts))
    number = {t: i for i, (_, t) in enumerate(names)}
    token = np.array([number[t] for c in counts for t in c])
    count = np.array([n for c in counts for n in c.values()], dtype=float)
    starts = np.cumsum([0, *map(len, counts[:-1])])
    yield part, Texts(np.array(labels), starts, token, count)
    squares = np.bincount(token, count ** 2)
    ends = np.searchsorted([p for p, _ in names], range(token_parts + 1))
    for to in range(token_parts):
        own = slice(ends[to], ends[to + 1])
        if own.start < own.stop:
            yield to, (part, [t for _, t in names[own]], squares[own])


def _start(found: tuple, classes: int, n_texts: int, reg_param: float) -> tuple[int, Tokens]:
    """A token part with all weights 0, from what the text parts found."""
    part, lists = found
    lists = list(lists)
    names = sorted({t for _, own, _ in lists for t in own})
    number = {t: i for i, t in enumerate(names)}
    places = {p: np.array([number[t] for t in own]) for p, own, _ in lists}
    squares = np.zeros(len(names))
    for p, _, own in sorted(lists, key=lambda x: x[0]):
        squares[places[p]] += own
    penalty = np.array([reg_param if t else 0.0 for t in names])
    share = 1 / max(classes, 2)  # a single class has nothing to learn
    scale = 1 / np.sqrt(squares / n_texts * share * (1 - share) + penalty)
    nothing = np.zeros((len(names), classes))
    return part, Tokens(names, places, scale[:, None], (penalty * scale ** 2)[:, None], nothing, nothing[None][:0])


def _send(kept: tuple[int, Tokens], step: np.ndarray) -> Iterator[tuple]:
    """The weights after a step, to the text parts that have the tokens."""
    part, tokens = kept
    weights = (tokens.weights + np.tensordot(step, tokens.past, 1)) * tokens.scale
    for to, places in tokens.places.items():
        yield to, (part, weights[places])


def _gradients(rows: Iterable) -> Iterator[tuple]:
    """The log loss of a part's texts and its gradient, to the token parts that sent the weights."""
    texts, sent = None, {}
    for part, found in rows:
        if isinstance(found, Texts):
            here, texts = part, found
        else:
            sent[found[0]] = found[1]
    if texts is None:
        return
    weights = np.concatenate([sent[p] for p in sorted(sent)])
    logits = np.add.reduceat(weights[texts.token] * texts.count[:, None], texts.starts)
    logits -= logits.max(1, keepdims=True)
    odds = np.exp(logits)
    total = odds.sum(1, keepdims=True)
    true = np.arange(len(texts.labels)), texts.labels
    loss = float((np.log(total[:, 0]) - logits[true]).sum())
    miss = odds / total
    miss[true] -= 1
    lengths = np.diff([*texts.starts, len(texts.token)])
    each = np.repeat(miss, lengths, axis=0) * texts.count[:, None]
    gradient = np.stack([np.bincount(texts.token, x, len(weights)) for x in each.T], axis=1)
    first = 0
    for to in sorted(sent):
        last = first + len(sent[to])
        yield to, (here, gradient[first:last], 0.0 if first else loss)  # the loss counts once
        first = last


def _move(rows: Iterable, step: np.ndarray, n_texts: int) -> Iterator[tuple[int, Tokens]]:
    """The token part after a step, with the gradient found there."""
    parts, found = {}, []
    for part, x in rows:
        if isinstance(x, Tokens):
            parts[part] = x
        else:
            found.append((part, *x))
    moved = {}
    for part, tokens in parts.items():
        change = np.tensordot(step, tokens.past, 1)
        weights = tokens.weights + change
        moved[part] = [change, np.zeros_like(weights), weights, float((tokens.penalty * weights ** 2).sum() / 2)]
    for part, at, gradient, loss in sorted(found, key=lambda x: x[:2]):
        moved[part][1][parts[part].places[at]] += gradient / n_texts
        moved[part][3] += loss / n_texts
    for part, (change, gradient, weights, loss) in moved.items():
        tokens = parts[part]
        gradient = gradient * tokens.scale + tokens.penalty * weights
        past = gradient[None]
        if len(tokens.past):
            k = len(tokens.past) // 2
            steps = [*tokens.past[:k], change][-MEMORY:]
            changes = [*tokens.past[k:-1], gradient - tokens.past[-1]][-MEMORY:]
            past = np.stack([*steps, *changes, gradient])
        yield part, replace(tokens, weights=weights, past=past, loss=loss)


def _measure(kept: tuple[int, Tokens]) -> tuple[float, np.ndarray]:
    """The part's share of the loss and of the inner products."""
    flat = kept[1].past.reshape(len(kept[1].past), -1)
    return kept[1].loss, flat @ flat.T


def _next_step(products: np.ndarray) -> np.ndarray:
    """The L-BFGS step as shares of the remembered vectors, from their inner products."""
    k = len(products) // 2
    step, taken = np.zeros(2 * k + 1), np.zeros(k)
    step[-1] = -1
    for i in reversed(range(k)):
        taken[i] = step @ products[i] / products[i, k + i]
        step[k + i] -= taken[i]
    if k:
        step *= products[k - 1, 2 * k - 1] / products[2 * k - 1, 2 * k - 1]
    for i in range(k):
        step[i] += taken[i] - step @ products[k + i] / products[i, k + i]
    return step


def fit(rows: DataFrame, classes: list[int], reg_param: float, max_iter: int) -> RDD:
    """``(token, weights)`` of every token of the rows ``(id, label, words)``, one weight for each of ``classes``.

    Rows are dealt by id. All of ``classes`` must be among the labels.
    """
    n_texts, n_tokens = rows.select(F.count(F.lit(1)), F.sum(F.size("words") + 1)).first()
    text_parts = ceil(n_tokens / PART_TOKENS)
    token_parts = ceil(sqrt(text_parts))  # a text brings ever fewer new tokens
    label = F.array_position(F.array(*map(F.lit, classes)), F.col("label").cast("int")).cast("int") - 1
    read = (rows.repartition(text_parts, "id").select(label, "words").rdd
            .mapPartitionsWithIndex(partial(_read_texts, token_parts=token_parts)).persist(StorageLevel.MEMORY_AND_DISK))
    texts = read.filter(lambda x: isinstance(x[1], Texts)).partitionBy(text_parts, int).persist(StorageLevel.MEMORY_AND_DISK)
    tokens = (read.filter(lambda x: not isinstance(x[1], Texts)).groupByKey(token_parts, int)
              .mapPartitions(partial(map, partial(_start, classes=len(classes), n_texts=n_texts, reg_param=reg_param)),
                             preservesPartitioning=True)
              .persist(StorageLevel.MEMORY_AND_DISK))
    step, loss, slope = np.zeros(0), np.inf, 0.0
    for i in range(max_iter + 1):
        sent = tokens.flatMap(partial(_send, step=step)).partitionBy(text_parts, int)
        found = texts.union(sent).mapPartitions(_gradients).partitionBy(token_parts, int)
        moved = (tokens.union(found)
                 .mapPartitions(partial(_move, step=step, n_texts=n_texts), preservesPartitioning=True)
                 .persist(StorageLevel.MEMORY_AND_DISK))
        if i % CHECKPOINT_PASSES == 0:
            moved.checkpoint()
        losses, products = zip(*moved.map(_measure).collect(), strict=True)
        if sum(losses) > loss + slope / 10_000 + 1e-12:  # too far
            moved.unpersist()
            step, slope = step / 2, slope / 2
            continue
        tokens.unpersist()
        tokens, loss, products = moved, sum(losses), sum(products)
        if products[-1, -1] <= TOLERANCE ** 2:
            break
        step = _next_step(products)
        slope = step @ products[-1]
    read.unpersist()
    return tokens.flatMap(lambda x: zip(x[1].names, x[1].weights * x[1].scale, strict=True))
