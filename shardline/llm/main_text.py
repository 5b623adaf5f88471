"""Main text of web pages by a linear-chain conditional random field over their leaf blocks.

A page is cut into blocks. Each block has features of its ancestors (tags, and
words of their class and id) and of its text (length, share inside links, closing
mark). The model scores whether a block is main text and how likely it follows
from the block before; Viterbi decoding picks the best labels for the page as
a whole. It is trained on a fixed number of labelled pages.

Defined results: a null, empty or text-free page gives the empty text.
"""

from __future__ import annotations

import functools
import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardline.llm.blocks import Block, page_blocks
from shardline.llm.sample_pages import sample_page

#: Labelled pages that the model learns from, and training steps.
TRAINING_PAGES, TRAINING_STEPS = 600, 150
#: Step size, and pull of the weights towards zero.
STEP, SHRINK = 0.1, 1e-4


class Model(NamedTuple):
    """Score of main text per feature, and per label of the previous and the own block."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]


def block_features(block: Block) -> list[str]:
    size = f"size:{min(len(block.text).bit_length(), 9)}"
    links = f"links:{round(block.linked * 3)}"
    end = f"end:{block.text[-1] in '.!?:;\"'}"
    return ["all", size, links, end, f"{size} {links}", *block.ancestors]


def labelled_blocks(rng: random.Random) -> tuple[list[Block], list[int]]:
    """The blocks of one sample page, and whether each is main text.

    A mark at the start of each piece's text tells which piece a block came from.
    """
    pieces = sample_page(rng)
    marked = "".join(p.replace(">", f">\x01{int(main)}\x02") if "<" in p else p for p, main in pieces)
    blocks, labels = [], []
    for block in page_blocks(marked):
        text, label = "", 0
        for part in block.text.split("\x01"):
            if "\x02" in part:
                mark, part = part.split("\x02", 1)
                label = int(mark) if part.strip() else label
            text += part
        if text := text.strip():
            blocks.append(block._replace(text=text))
            labels.append(label)
    return blocks, labels


@functools.cache
def trained_model(pages: int = TRAINING_PAGES, seed: int = 1) -> Model:
    """The model that makes the labels of the sample pages most likely, by gradient steps over all of them."""
    rng = random.Random(seed)
    samples = [s for s in (labelled_blocks(rng) for _ in range(pages)) if s[0]]
    names: dict[str, int] = {}
    longest = max(len(b) for b, _ in samples)
    label = np.full((len(samples), longest), -1)
    rows, columns = [], []
    for i, (blocks, labels) in enumerate(samples):
        label[i, : len(labels)] = labels
        for t, block in enumerate(blocks):
            found = [names.setdefault(f, len(names)) for f in block_features(block)]
            rows += [i * longest + t] * len(found)
            columns += found
    rows, columns, there = np.array(rows), np.array(columns), label >= 0
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    seen_w, seen_m = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(TRAINING_STEPS):
        score = np.bincount(rows, weights[columns], label.size).reshape(label.shape)
        main, pairs = marginals(score, there, moves)
        error = np.where(there, (label == 1) - main, 0).ravel()
        slope = np.bincount(columns, error[rows], len(names)) / len(samples) - SHRINK * weights
        follows = there[:, 1:]
        seen = np.array([[((label[:, :-1] == a) & (label[:, 1:] == b) & follows).sum() for b in (0, 1)] for a in (0, 1)])
        slope_m = (seen - pairs) / len(samples) - SHRINK * moves
        seen_w += slope**2
        seen_m += slope_m**2
        weights += STEP * 5 * slope / np.sqrt(seen_w)
        moves += STEP * 5 * slope_m / np.sqrt(seen_m)
    return Model({n: float(weights[i]) for n, i in names.items()}, tuple(map(tuple, moves.tolist())))


def marginals(score: np.ndarray, there: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of main text per block of each page, and expected number of each pair of neighbouring labels."""
    n, length = score.shape
    own = np.stack([np.zeros_like(score), score], 2)
    ahead, back = np.zeros((n, length, 2)), np.zeros((n, length, 2))
    ahead[:, 0] = own[:, 0]
    for t in range(1, length):
        step = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + own[:, t]
        ahead[:, t] = np.where(there[:, t, None], step, ahead[:, t - 1])
    for t in range(length - 2, -1, -1):
        later = own[:, t + 1] + back[:, t + 1]
        step = np.logaddexp(moves[:, 0] + later[:, :1], moves[:, 1] + later[:, 1:])
        back[:, t] = np.where(there[:, t + 1, None], step, 0)
    total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
    main = np.exp(ahead[:, :, 1] + back[:, :, 1] - total[:, None])
    joint = ahead[:, :-1, :, None] + moves + (own + back)[:, 1:, None, :] - total[:, None, None, None]
    return main, np.where(there[:, 1:, None, None], np.exp(np.minimum(joint, 0)), 0).sum((0, 1))


def best_labels(blocks: list[Block], model: Model) -> list[bool]:
    """The likeliest labels of a page's blocks, by Viterbi decoding."""
    (stay0, enter), (leave, stay1) = model.moves
    other = main = 0.0
    came: list[tuple[bool, bool]] = []
    for t, block in enumerate(blocks):
        score = sum(model.weights.get(f, 0.0) for f in block_features(block))
        if t:
            came.append((main + leave > other + stay0, main + stay1 > other + enter))
            other, main = max(other + stay0, main + leave), max(other + enter, main + stay1)
        main += score
    labels = [main > other]
    for from_other, from_main in reversed(came):
        labels.append(from_main if labels[-1] else from_other)
    return labels[::-1]


def main_text(page: str, model: Model) -> str:
    """The main text of a page, a line for each block."""
    blocks = page_blocks(page)
    return "\n".join(b.text for b, main in zip(blocks, best_labels(blocks, model), strict=True) if main) if blocks else ""


def extract_text(pages: DataFrame, page: str | Column, into: str = "text", model: Model | None = None) -> DataFrame:
    """Add ``into``: the main text of each page."""
    model = model or trained_model()

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((main_text(p.as_py() or "", model) for p in batch), pa.string())

    return pages.withColumn(into, texts(page))
