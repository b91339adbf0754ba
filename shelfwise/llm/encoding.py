"""Exact byte-level BPE encoding of whole texts, shared by the token operators."""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np

#: How a byte-level BPE cuts a text into words (its published pattern).
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """The tokenizer's JSON definition, read once on the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def load_tokenizer(definition: str):
    """The library's tokenizer for whole texts: no padding and no truncation."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def splits_at_spaces(definition: str) -> bool:
    """Whether the tokenizer starts a new word at every space before a non-space."""
    d = json.loads(definition)
    pre = d.get("pre_tokenizer") or {}
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"])
                and not any(c.isspace() for c in t["content"]) for t in d["added_tokens"])
    return (plain and d.get("normalizer") is None and pre.get("type") == "ByteLevel"
            and pre.get("use_regex", True) and not pre.get("add_prefix_space", True))


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def merge_engine(definition: str):
    """A faster merger with the same merges, or None where it could differ.

    The library spends most of its time on offsets that no caller here reads.
    With the same merges in id order and the same word pattern, tiktoken
    returns the same ids; both are compared in the tests.
    """
    d = json.loads(definition)
    vocabulary, merges = d["model"]["vocab"], d["model"].get("merges", [])
    pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
    if not splits_at_spaces(definition) or d["model"]["type"] != "BPE" or any(
            vocabulary["".join(p)] != 256 + i for i, p in enumerate(pairs)):
        return None
    import tiktoken

    byte_of = byte_alphabet()
    added = {t["content"] for t in d["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in vocabulary.items() if token not in added}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks,
                             special_tokens={})


class TextEncoder:
    """Encode whole texts as the tokenizers library does, without special tokens added.

    Texts that hold a special string or an unassigned character, on which
    libraries may differ, go to the tokenizers library itself.
    """

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.engine = merge_engine(definition)
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.assigned: set[str] = set()

    def plain(self, text: str) -> bool:
        """Whether the merge engine is sure to agree with the library on ``text``."""
        if not self.engine or any(s in text for s in self.special):
            return False
        new = set(text) - self.assigned
        fine = {c for c in new if unicodedata.category(c) != "Cn"}
        self.assigned |= fine
        return len(fine) == len(new)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, as unsigned 32-bit integers."""
        if self.plain(text):
            return self.engine.encode_to_numpy(text, disallowed_special=())
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
