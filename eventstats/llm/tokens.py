"""Token ids of whole texts by a tokenizer file, with a word cache.

The tokenizer ``word_bpe_49k.json`` drops white space before it merges, so a
text's ids are those of its white-space-separated words in a row. Natural text
repeats its words, so each worker keeps the ids of the words it has met, up to
``CACHE_WORDS``, and asks the tokenizer only about new ones.
"""

from __future__ import annotations

import os
import re
import string
import sys

import numpy as np

VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = 2
WORD_END = "</w>"
CACHE_WORDS = 1_000_000
JOINED_WORDS = 1_000
PUNCTUATION = string.punctuation.encode()


def default_tokenizer() -> str:
    """The tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class KnownWords(dict):
    """Ids by word. A word asked for the first time is listed in ``new`` and gets a placeholder to be filled."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> bytearray:
        self.new.append(word)
        ids = self[word] = bytearray()
        return ids


class WordEncoder:
    """Encodes texts to little-endian 16-bit ids (the vocabulary has fewer than 65,536)."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, marks)) or "(?!)")
        self.special_start = os.path.commonprefix(marks).encode()
        self.words = KnownWords()
        self.ends_word = np.zeros(1 << 16, bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    @classmethod
    def shared(cls, path: str) -> "WordEncoder":
        """One encoder for all tasks that a worker process runs.

        Every task unpickles this class anew, so the encoder is kept with the process's modules.
        """
        key = f"{__name__}:{path}"
        if key not in sys.modules:
            sys.modules[key] = cls(path)
        return sys.modules[key]

    def _parts(self, word: bytes) -> tuple[str, str]:
        """A word as stem and final punctuation, where the tokenizer always splits between the two.

        A word that holds a special token stays whole: the tokenizer knows the token only as it is written.
        """
        stem = word.rstrip(PUNCTUATION)
        if stem.isalpha():  # Latin letters only
            return stem.lower().decode(), word[len(stem):].decode()
        text = word.decode("utf-8", "replace")
        if self.special_start in word and self.special.search(text):
            return text, ""
        stem = text.rstrip(string.punctuation)
        if not stem or not stem[-1].lower()[-1].isalpha():
            stem = text
        return (stem.lower() if stem.isascii() else stem), text[len(stem):]

    @staticmethod
    def _is_one_word(stem: str) -> bool:
        """Whether the tokenizer surely sees one word: Latin letters that stay letters in lower case."""
        if stem.isascii():
            return stem.isalpha()
        low = stem.lower()
        return low.isalpha() and max(low) < "\u0250"

    def _ids_of(self, stems: set[str]) -> dict[str, bytes]:
        """The ids of each stem. Single words are encoded many in one text and told apart by their last tokens."""
        single = list(filter(self._is_one_word, stems))
        rest = list(stems.difference(single))
        texts = [" ".join(single[i:i + JOINED_WORDS]) for i in range(0, len(single), JOINED_WORDS)]
        found = [np.array(x.ids, "<u2") for x in self.tokenizer.encode_batch_fast(texts + rest, add_special_tokens=False)]
        joined = np.concatenate([np.zeros(0, "<u2"), *found[:len(texts)]])
        ends = (2 * np.flatnonzero(self.ends_word[joined]) + 2).tolist()
        raw = joined.tobytes()
        ids = {stem: raw[a:b] for stem, a, b in zip(single, [0, *ends], ends)}
        return ids | {stem: x.tobytes() for stem, x in zip(rest, found[len(texts):])}

    def _learn(self) -> None:
        """Fill the placeholders of the new words, also where texts already hold them."""
        new, self.words.new = self.words.new, []
        parts = [self._parts(w) for w in new]
        # a known word that only has new punctuation behind it isn't encoded again
        met = {stem: self.words.get(stem.encode()) for stem, tail in parts if tail}
        met = {stem: ids for stem, ids in met.items() if ids}
        ids = met | self._ids_of({p for pair in parts for p in pair}.difference(met))
        for word, (stem, tail) in zip(new, parts):
            self.words[word][:] = whole = ids[stem] + ids[tail]
            self.words[word] = whole

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, without an end mark."""
        if len(self.words) > CACHE_WORDS:
            self.words = KnownWords()
        ids_of = self.words.__getitem__
        # the tokenizer reads all letters in lower case but for those of its special tokens
        found = [list(map(ids_of, (t if self.special_start in t else t.lower()).split())) for t in texts]
        self._learn()
        return [b"".join(ids) for ids in found]
