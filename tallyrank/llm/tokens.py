"""Fast, exact encoding of long texts with a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

CACHED_WORDS = 100_000
# Marks for words met once, a byte each.
MARKS = 2**22
LONGEST_CACHED = 64
# The letters of Latin-1 beside ASCII, which byte-level vocabularies spell as two signs each.
ACCENTED = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
# White space other than that which begins a word.
OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
LETTERS = re.compile(rf" ?[A-Za-z{ACCENTED}]+")
# Letters, the line feed before them and the punctuation after them stand alone; all else goes by white space.
CHUNKS = re.compile(rf" ?[A-Za-z{ACCENTED}]++(?=[ \n.,;:!?*#]|\Z)|[.,;:!?*#]++(?=[ \n]|\Z)|\n(?=[A-Za-z{ACCENTED}])|[ \n]*[^ \n]+|[ \n]+")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts by remembering the ids of words.

    Byte-level and word-level vocabularies never merge across the start of a run of
    white space, so a text's ids are those of its words in a row, each with the white
    space before it. Nor do they merge letters with punctuation after them, so a word is
    the same one at the end of a sentence. Words recur, which makes this several times
    faster than encoding each text afresh. Where
    other white space stands at the edge of a word, the text is encoded as a whole.
    Most words of a large corpus never recur, so a word is only remembered when a second text
    has it; a mark at its hash stands for the first. When the memory is full, it is kept as the earlier one
    and a new one begins, which takes over each word that is used again; the others are forgotten a turn later.
    A text that holds a special token by name gets that token's id, as the tokenizer gives it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.met = bytearray(MARKS)
        self.model = self.tokenizer.model
        # The model's own memory of words only costs time beside this one.
        self.model._resize_cache(0)
        self.tokenize = self.model.tokenize
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        space = splitter.pre_tokenize_str(normalizer.normalize_str(" a") if normalizer else " a")[0][0]
        self.space = space.removesuffix("a")
        self.spelled = str.maketrans({letter: splitter.pre_tokenize_str(letter)[0][0] for letter in ACCENTED})

    def plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, word: str) -> bytes:
        """Ids of a new word; the model alone does for letters, without the records of a whole text."""
        spaced = word[0] == " "
        letters = word[1:] if spaced else word
        if not letters.isascii():
            if not LETTERS.fullmatch(word):
                return self.plain(word)
            letters = (letters.lower() if self.lowers else letters).translate(self.spelled)
        elif not letters.isalpha():
            return self.plain(word)
        elif self.lowers:
            letters = letters.lower()
        return array("I", [token.id for token in self.tokenize(self.space + letters if spaced else letters)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; none for a null."""
        if not text:
            return b""
        if any(name in text for name in self.added):
            return self.plain(text)
        words = CHUNKS.findall(text)
        different = set(words)
        if any(map(text.__contains__, OTHER_SPACES)) and any(word[-1].isspace() or word.lstrip(" \n")[0].isspace() for word in different if word not in ("\n", words[-1])):
            return self.plain(text)
        if new := different.difference(self.known):
            if len(self.known) > CACHED_WORDS:
                self.earlier, self.known, self.met = self.known, {}, bytearray(MARKS)
                new = different
            earlier, encoded = self.earlier, self.word
            self.known.update({word: earlier[word] if word in earlier else encoded(word) for word in new})
        ids = b"".join(map(self.known.__getitem__, words))
        for word in new:
            mark = hash(word) % MARKS
            if len(word) > LONGEST_CACHED or not (self.met[mark] or word in self.earlier):
                del self.known[word]
            self.met[mark] = 1
        return ids


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process, kept from task to task with its words."""
    return TextEncoder(path)
