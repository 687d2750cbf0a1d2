"""Fill-in-the-middle training texts: a text is cut at two token borders and
written with its middle last, so that a model learns to fill gaps.

The borders of a batch of texts are held in compressed containers of 2**16
character places each: sorted places, a bitmap or runs, whichever is smallest.
Cumulative counts lead from the number of a border to its container, which
selects the place, so cuts never need the borders written out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.store import documents
from logsift.llm.words import text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text whose borders are found at a time.
BLOCK_BYTES = 1 << 20
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


class Places:
    """A few sorted places of a container."""

    def __init__(self, low: np.ndarray):
        self.low = low

    def select(self, k: np.ndarray) -> np.ndarray:
        return self.low[k].astype(np.int64)


class Bitmap:
    """A bit per place, with the number of places before each 64-bit word."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << 16, np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits).reshape(-1, 8)
        self.before = np.append(0, np.cumsum(bits.reshape(-1, 64).sum(1, dtype=np.int64))[:-1])

    def select(self, k: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, k, "right") - 1
        seen = np.cumsum(np.unpackbits(self.words[word], axis=1), axis=1, dtype=np.uint8)
        return word * 64 + (seen == (k - self.before[word] + 1)[:, None]).argmax(1)


class Runs:
    """Consecutive places, with the number of places before each run."""

    def __init__(self, low: np.ndarray, starts: np.ndarray):
        self.starts, self.before = low[starts], starts

    def select(self, k: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, k, "right") - 1
        return self.starts[run].astype(np.int64) + k - self.before[run]


def container(low: np.ndarray) -> Places | Bitmap | Runs:
    """The smallest container for sorted places below 2**16."""
    low = low.astype(np.uint16)
    starts = np.append(0, np.flatnonzero(np.diff(low) != 1) + 1)
    if 4 * len(starts) < min(2 * len(low), 8192):
        return Runs(low, starts)
    return Places(low) if 2 * len(low) <= 8192 else Bitmap(low)


class BorderSet:
    """Ascending places, added in order; ``select`` finds them by number."""

    def __init__(self):
        self.keys, self.containers, self.before, self.open = [], [], [0], []

    def add(self, places: np.ndarray) -> None:
        """Adds places, all greater than those before."""
        for part in np.split(places, np.flatnonzero(np.diff(places >> 16)) + 1) if len(places) else []:
            if self.open and self.open[0][0] >> 16 != part[0] >> 16:
                self.close()
            self.open.append(part)

    def close(self) -> None:
        """Compresses what was added last; call it once before ``select``."""
        places = np.concatenate(self.open)
        self.keys.append(int(places[0]) >> 16)
        self.containers.append(container(places & 0xFFFF))
        self.before.append(self.before[-1] + len(places))
        self.open = []

    def select(self, numbers: np.ndarray) -> np.ndarray:
        """The places of the borders with these numbers, from 0."""
        inside, out = np.searchsorted(self.before, numbers, "right") - 1, np.empty(len(numbers), np.int64)
        order = np.argsort(inside, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(inside[order])) + 1) if len(order) else []:
            c = inside[rows[0]]
            out[rows] = (self.keys[c] << 16) + self.containers[c].select(numbers[rows] - self.before[c])
        return out


def borders(texts: pa.Array) -> tuple[BorderSet, np.ndarray, np.ndarray]:
    """Where the tokens of ``texts`` start, as places in all their characters
    end to end, closed by the end; the number of each text's first border, and
    the place where each text starts (both with the end added).

    A token is a run of the letters A-Z and a-z or any other character."""
    data, starts = text_bytes(texts)
    found, letter_before, chars, tokens = BorderSet(), False, 0, 0
    first, place = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    for at in range(0, len(data), BLOCK_BYTES):
        block = data[at : at + BLOCK_BYTES]
        letter, lead = _LETTER[block], (block & 0xC0) != 0x80
        new = lead & ~(letter & np.append(letter_before, letter[:-1]))
        here = slice(*np.searchsorted(starts, [at, at + len(block)]))
        new[starts[here] - at] = True
        number = np.cumsum(lead)
        found.add(chars + number[new] - 1)
        place[here] = chars + number[starts[here] - at] - 1
        first[here] = tokens + np.cumsum(new)[starts[here] - at] - 1
        chars, tokens, letter_before = chars + int(number[-1]), tokens + int(new.sum()), bool(letter[-1])
    place[starts == len(data)], first[starts == len(data)] = chars, tokens
    found.add(np.array([chars]))
    found.close()
    return found, first, place


def _cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Number of tokens, and both cuts in characters, for two random numbers."""
    found, first, place = borders(pa.Array.from_pandas(texts, type=pa.string()))
    tokens = np.diff(first)
    low, high = (found.select(first[:-1] + x.to_numpy() % (tokens + 1)) - place[:-1] for x in (one, other))
    return pd.DataFrame({"tokens": tokens, "low": np.minimum(low, high), "high": np.maximum(low, high)})


def fill_in_middle(
    docs: DataFrame, seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars``
    and ``output`` of every row of ``docs``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle; that percentage of the texts that are cut) or ``plain`` (the text as
    it is, without cut lengths: ``plain_percent`` of texts, and all that are
    empty or hold a marker).  Form and cuts follow from ``seed`` and the key
    alone, so reruns agree and rows with equal keys draw the same numbers; a
    null key counts as an empty one and a null text as empty.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cuts = F.pandas_udf(_cuts, "tokens long, low long, high long")
    whole, cut = F.col("whole"), F.col("cut")
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = (
        F.when((whole == "") | marked | (drawn[2] % 100 >= 100 - plain_percent), "plain")
        .when(drawn[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    )
    low, high = cut["low"].cast("int"), cut["high"].cast("int")
    prefix, middle, suffix = F.substring(whole, F.lit(1), low), F.substring(whole, low + 1, high - low), F.substring(whole, high + 1, F.length(whole))
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("whole"))
    return rows.select("doc_id", "whole", form.alias("form"), cuts("whole", drawn[0], drawn[1]).alias("cut")).select(
        "doc_id",
        cut["tokens"].alias("n"),
        "form",
        F.when(F.col("form") != "plain", cut["low"]).alias("prefix_chars"),
        F.when(F.col("form") != "plain", cut["high"] - cut["low"]).alias("middle_chars"),
        F.when(F.col("form") == "plain", whole)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).alias("output"),
    )


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that ``output`` was made from.  Texts with markers of their own
    are always plain, so the first of each marker is the one that was added."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(F.col(form) == "plain", F.col(output))
        .when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is rearranged for training, with digests of the result
    and of the text restored from it."""
    return fill_in_middle(documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"),
    )
