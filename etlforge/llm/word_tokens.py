"""Token ids of texts, looked up word by word."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np

# Texts and cached words are what a task holds; a machine runs several tasks.
CACHED_WORDS, TEXTS = 300_000, 100
# Where punctuation follows a letter, most tokenizers begin a new part.
WORD_END = re.compile(r"(?<=[a-z])(?=[.,;:!?])")
# Words of Latin letters, digits and punctuation, whose parts are plain to see.
# An apostrophe can begin an ending of its own, and "<|" a special token.
PLAIN = re.compile(r"(?!.*<\|)[!-&(-~À-ÖØ-öø-ÿ]+")
ACCENTED = re.compile("[ß-öø-ÿ]")
PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|\n|[^a-z0-9ß-öø-ÿ\n]+")
# Plain words that show whether a tokenizer parts and writes them as expected.
SAMPLE = ["Word", "straße", "ÀÉÎÕÜ", "çãoñø", "a1b22", "3.14", "end.", "(x+y)*2", "&&&", "---", "<b>", "semi;colon", "UPPER_case", "ÿþð"]


class WordTokens(dict):
    """Token ids of words as little-endian integers of ``width`` bytes.

    For tokenizers that drop white space and join nothing across it: a text's
    ids are those of its words.  The words of a batch that are not known yet
    are tokenised together, each once.  Where the tokenizer also ignores case
    and parts punctuation from the word before it, such words count as one.
    Plain words skip its normaliser and its pattern, which take longer than
    the vocabulary, if a sample of words gets the same ids that way.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.parts_words = self._ids(["Word, Of"]) == self._ids(["word , of"])
        self.bare = Tokenizer.from_file(path)
        self.bare.normalizer, self.bare.pre_tokenizer = None, WhitespaceSplit()
        spelt = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # A line break closes each word; no plain word holds one.
        self.letters = {letter: spelt(letter)[0][0] for letter in ["\n", *map(chr, range(0xDF, 0x100))]}
        marks = self.bare.encode(self.letters["\n"], add_special_tokens=False).ids
        self.mark = marks[0] if len(marks) == 1 else None
        self.knows_plain = self.mark is not None and self._plain_ids(SAMPLE) == self._ids(SAMPLE)

    def _ids(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("H" if self.width == 2 else "I", word.ids).tobytes() for word in found]

    def _plain_ids(self, words: list[str]) -> list[bytes]:
        text = " ".join(PARTS.findall("\n".join([*words, ""]).lower())).replace("\n", self.letters["\n"])
        text = ACCENTED.sub(lambda found: self.letters[found[0]], text)
        ids = np.array(self.bare.encode_batch_fast([text], add_special_tokens=False)[0].ids, f"<u{self.width}")
        ends = (np.flatnonzero(ids == self.mark) * self.width).tolist()
        packed = ids.tobytes()
        return [packed[begin + self.width:end] for begin, end in pairwise([-self.width, *ends])]

    def _learn(self, words: list[str]) -> None:
        plain = [word for word in words if PLAIN.fullmatch(word)] if self.knows_plain else []
        self.update(zip(plain, self._plain_ids(plain)))
        others = [word for word in words if word not in self]
        self.update(zip(others, self._ids(others)))

    def _words(self, text: str) -> list[str]:
        if self.parts_words:
            # Names of special tokens, as in <|name|>, keep their case; beyond ASCII, lower() may differ
            text = WORD_END.sub(" ", text.lower() if text.isascii() and "<|" not in text else text)
        return text.replace("\n", " ").split(" ")

    def of(self, texts: list[str]) -> Iterator[bytes]:
        for first in range(0, len(texts), TEXTS):
            words = [self._words(text) for text in texts[first:first + TEXTS]]
            if len(self) > CACHED_WORDS:
                self.clear()
            new = [word for word in set().union(*words) if word not in self]
            for at in range(0, len(new), 10_000):
                self._learn(new[at:at + 10_000])
            yield from (b"".join(map(self.__getitem__, text)) for text in words)


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)
