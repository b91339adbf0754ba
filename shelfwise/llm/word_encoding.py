"""Encoding with a word-end BPE vocabulary, each distinct word once."""

from __future__ import annotations

import json
import unicodedata
from array import array

from shelfwise.llm.encoding import byte_alphabet, load_tokenizer

#: How such a vocabulary cuts a lower-cased text; white space never enters a token.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Words kept at a time; beyond them the memory starts anew.
MOST_WORDS = 400_000

#: Longer words are encoded each time they occur.
LONGEST = 64


def drops_white_space(definition: dict) -> bool:
    """Whether the words between white space can be encoded one by one."""
    steps = (definition.get("normalizer") or {}).get("normalizers", [])
    cuts = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    split = cuts[0]
    return ([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
            and split.get("pattern") == {"Regex": WORD_PARTS} and split.get("invert") is True
            and split.get("behavior") == "Removed" and len(cuts) == 2
            and cuts[1]["type"] == "ByteLevel" and not cuts[1]["use_regex"]
            and not cuts[1]["add_prefix_space"] and definition["post_processor"] is None)


class WordEncoder(dict):
    """Maps a lower-cased word to its ids, packed as 32-bit integers, and learns new ones.

    ``encode`` gives a whole text's ids as the tokenizers library does without
    added special tokens.  Texts with a special string, or with characters that
    lower-casing word by word could treat differently, go to the library whole.
    """

    def __init__(self, definition: str):
        super().__init__()
        d = json.loads(definition)
        self.tokenizer = load_tokenizer(definition)
        self.model = self.tokenizer.model
        self.by_word = drops_white_space(d)
        self.special = [t["content"].lower() for t in d["added_tokens"]]
        self.shown = {b: c for c, b in byte_alphabet().items()}
        self.plain: set[str] = set()

    def _library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (".", ",", ";", ":", "!", "?") and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha():
            letters = unicodedata.normalize("NFC", word).encode().decode("latin-1")
            ids = array("I", [t.id for t in self.model.tokenize(letters.translate(self.shown))]
                        ).tobytes()
        else:
            ids = self._library(word)
        if len(word) <= LONGEST:
            self[word] = ids
        return ids

    def _by_word(self, text: str, lowered: str) -> bool:
        """Marks, unassigned characters and the letters whose lower case depends on others need care."""
        new = set(text) - self.plain
        fine = {c for c in new if c not in "İΣ" and unicodedata.category(c)[0] != "M"
                and unicodedata.category(c) != "Cn"}
        self.plain |= fine
        return (self.by_word and len(fine) == len(new)
                and not any(s in lowered for s in self.special))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, packed as unsigned 32-bit integers."""
        lowered = text.lower()
        if not self._by_word(text, lowered):
            return self._library(text)
        if len(self) > MOST_WORDS:
            self.clear()
        for space in "\n\t\r":
            lowered = lowered.replace(space, " ")
        return b"".join(map(self.__getitem__, lowered.split(" ")))
