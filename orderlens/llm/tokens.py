"""Encoding texts with a vocabulary that drops white space between words.

Such a tokenizer treats every word alone, so each distinct word is encoded
once and remembered; a text is the concatenation of its words' ids.  It ignores
case and separates punctuation from letters, so a word is remembered once for
all its capitals, and one that ends a clause shares the ids of the bare word.
"""

from __future__ import annotations

import os
from array import array

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from orderlens.workers import ship_with_tasks

ship_with_tasks(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
REMEMBERED_BYTES = 250 << 20
#: What Python needs for a remembered word besides its letters and ids.
WORD_BYTES = 150
MARKS = b",.;:!?"


def tokenizer_text(path: str | None = None) -> str:
    """Contents of a tokenizer file, by default the word vocabulary in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def share_tokenizer(spark: SparkSession, tokenizer: str) -> Broadcast:
    """Send a tokenizer to all tasks, for :func:`shared_encoder`."""
    return spark.sparkContext.broadcast({"tokenizer": tokenizer})


def shared_encoder(shared: Broadcast) -> WordEncoder:
    """The encoder of this Python worker; its tasks share the words they have learned."""
    held = shared.value
    if "encoder" not in held:
        held["encoder"] = WordEncoder(held["tokenizer"])
    return held["encoder"]


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(tokenizer)
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that are not known yet."""
        if self.size > REMEMBERED_BYTES:
            self.known.clear()
            self.size = 0
        new = [word for word in words if word not in self.known]
        marked = {word for word in new if word[-1] in MARKS and b"a" <= word[-2:-1] <= b"z"}
        bare = {word for word in new if word not in marked}
        bare.update(part for word in marked for part in (word[:-1], word[-1:]) if part not in self.known)
        plain = list(bare)
        encoded = self.library.encode_batch_fast([word.decode() for word in plain], add_special_tokens=False)
        self.known.update((word, array("I", found.ids).tobytes()) for word, found in zip(plain, encoded))
        self.known.update((word, self.known[word[:-1]] + self.known[word[-1:]]) for word in marked)
        self.size += sum(len(word) + len(self.known[word]) + WORD_BYTES for word in bare | marked)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of UTF-8 texts; a null text has none."""
        # In capitals, the name of a special token would be plain text; such texts keep their case.
        split = [(text if b"<|" in text else text.lower()).split() for text in (text or b"" for text in texts)]
        self.learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def count(self, texts: list[bytes]) -> list[int]:
        """Number of ids of each text."""
        return [len(ids) // 4 for ids in self.encode(texts)]
