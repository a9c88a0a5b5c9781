"""Token ids of whole texts from a tokenizer file whose tokens never cross white space.

Words repeat far more often than they are new, so each is encoded once and then
looked up. The ids are those of encoding the whole text in one piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core

KNOWN_WORDS = 600_000
GROUP_BYTES = 1 << 23
ENDINGS = b",.;:!?|"


def read_text(spark: SparkSession, path: str) -> str:
    """A tokenizer file from any storage, or from the local disk of the machine that submits the job."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as f:
            return f.read()
    return spark.read.text(path, wholetext=True).first()[0]


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, with an end id after each text.

    The tokenizer must be a byte-level one that ignores case and white space and
    keeps runs of letters apart from all else.
    """

    def __init__(self, tokenizer_json: str, end_id: int = 1):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
        self.end = np.array([end_id], "<u4").tobytes()
        self.bytes_as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a missing text counts as empty."""
        sizes = np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + GROUP_BYTES)))
            yield from self._encode(texts[at:to].fill_null(""))
            at = to

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.binary()).to_pylist()
        self._look_up([w for w in distinct if w not in self.known])
        parts = [self.known[w] for w in distinct] + [self.end]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        ids = np.frombuffer(b"".join(parts), "<u4")
        ends = words.offsets.to_numpy()[1:] - words.offsets[0].as_py()
        use = np.insert(coded.indices.to_numpy(), ends, len(distinct))  # the end id closes each text
        size = sizes[use]
        until = np.cumsum(size)
        found = ids[np.repeat((np.cumsum(sizes) - sizes)[use] - (until - size), size) + np.arange(until[-1])]
        cuts = until[ends + np.arange(len(ends))].tolist()
        return (found[a:b] for a, b in zip([0, *cuts], cuts))

    def _look_up(self, new: list[bytes]) -> None:
        split = []  # words that are another word and punctuation after it
        whole = set()
        for w in new:
            stem = w.rstrip(ENDINGS)
            if len(stem) < len(w) and stem and stem.decode().lower()[-1].isalpha():
                split.append((w, stem, w[len(stem) :]))
                whole.update(split[-1][1:])
            else:
                whole.add(w)
        self._learn([w for w in whole if w not in self.known])
        for w, stem, ending in split:
            self.known[w] = self.known[stem] + self.known[ending]

    def _learn(self, words: list[bytes]) -> None:
        """Runs of letters go straight to the tokenizer's model; the rest is encoded as lines of one text."""
        lines, others = [], []
        for w in words:
            line = w.decode()
            if line.isalpha() and (line.isascii() or line == normalize("NFC", line).lower()):
                if not line.isascii():
                    line = self.bytes_as_letters.pre_tokenize_str(line)[0][0]
                self.known[w] = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(line)])
            else:
                lines.append(line)
                others.append(w)
        found = self.tokenizer.encode("\n".join(lines), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        starts = np.array([a for a, _ in found.offsets], dtype=np.int64)
        ends = np.cumsum([len(x) + 1 for x in lines])
        cuts = (4 * np.searchsorted(starts, ends)).tolist()
        self.known.update(zip(others, (ids[a:b] for a, b in zip([0, *cuts], cuts))))


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str, end_id: int = 1) -> WordEncoder:
    """One encoder for each Python process, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer_json, end_id)
