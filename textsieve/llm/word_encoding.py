"""Token ids of many texts by the tokenizers library, each distinct word encoded once."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Words whose ids are kept; with more, the memory starts anew.
MOST_WORDS = 3 << 17
#: New words that are encoded as one text.
RUN = 2000
#: A byte-level vocabulary never joins what stands on the two sides of this place: a word's end before white space.
WORD_END = re.compile(r"(?<=\S)(?=[ \n])")
#: Words that the vocabulary's pattern cuts into their letters, with the space before them, and the marks behind.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ſ]+)([!-&(-/:-@[-`{-~]*)")
#: A space after other white space belongs to a longer run, so texts with these are cut by the pattern above.
SPACE_RUNS = [chr(c) + " " for c in range(0x3001) if chr(c).isspace()]


def read_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The public vocabulary file, whole; TOKENIZER_DIR names its folder unless one is given."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def parts(text: str) -> list:
    """The words of ``text``, to be encoded apart: a plain one follows a space, one in a tuple stands for itself."""
    if any(run in text for run in SPACE_RUNS):
        return [(part,) for part in WORD_END.split(text)]
    words = text.split(" ")
    words[0] = (words[0],)
    return words


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


class WordEncoder:
    """Encodes texts by a vocabulary and remembers the ids of words."""

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        spelled = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(spelled.values()) + 1, dtype=np.int64)
        self.widths[list(spelled.values())] = [len(piece) for piece in spelled]
        self.spelling = {ord(c): self.spell(c) for c in map(chr, range(0x180)) if not c.isascii() and PLAIN.fullmatch(c)}
        self.space = self.spell(" ")
        self.forget()

    def spell(self, piece: str) -> str:
        """How the vocabulary writes a piece of text: a character for each byte."""
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)[0][0]

    def forget(self) -> None:
        self.numbers, self.ids = Numbers(), np.empty(0, dtype=np.uint32)
        self.firsts = self.lengths = np.empty(0, dtype=np.int64)

    def encode_whole(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; the library's own record of a text is large, so there is one at a time."""
        return [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32) for text in texts]

    def encode_plain(self, words: list) -> tuple[list[int], list[int]]:
        """The ids of all plain words that follow a space, in a row, and how many each word has: 0 for others.

        It's known how the pattern cuts them, so the library's model gets the pieces at once.
        """
        tokenize, match, space, ids, lengths, marks = self.tokenizer.model.tokenize, PLAIN.fullmatch, self.space, [], [], {"": []}
        for word in words:
            known = len(ids)
            if not isinstance(word, tuple) and (found := match(word)):
                letters, tail = found.groups()
                ids += [token.id for token in tokenize(space + (letters if letters.isascii() else letters.translate(self.spelling)))]
                if tail not in marks:
                    marks[tail] = [token.id for token in tokenize(tail)]
                ids += marks[tail]
            lengths.append(len(ids) - known)
        return ids, lengths

    def learn(self, words: list) -> None:
        """Keep the ids of new words; those that follow a space and aren't plain are encoded many at once.

        One character of a vocabulary entry is one byte of text, which tells where each word's ids end.
        """
        plain_ids, lengths = self.encode_plain(words)
        lengths = np.array(lengths, dtype=np.int64)
        plain = lengths > 0
        alone = np.array([isinstance(word, tuple) for word in words])
        joined = ~alone & ~plain
        spaced = [" " + words[i] for i in np.flatnonzero(joined)]
        runs = self.encode_whole(["".join(spaced[i:i + RUN]) for i in range(0, len(spaced), RUN)])
        ids = np.concatenate([np.empty(0, dtype=np.uint32), *runs])
        reached = np.cumsum(self.widths[ids])
        ends = np.searchsorted(reached, np.cumsum([len(word.encode()) for word in spaced])) + 1
        others = self.encode_whole([word[0] for word in words if isinstance(word, tuple)])
        lengths[joined], lengths[alone] = np.diff(ends, prepend=0), [len(own) for own in others]
        firsts, known = np.empty(len(words), dtype=np.int64), len(self.ids)
        for kind in (joined, alone, plain):
            firsts[kind] = known + np.cumsum(lengths[kind]) - lengths[kind]
            known += int(lengths[kind].sum())
        self.firsts = np.concatenate([self.firsts, firsts])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids, *others, np.array(plain_ids, dtype=np.uint32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if len(self.numbers) > MOST_WORDS:
            self.forget()
        known, places, sizes = len(self.numbers), [], []
        for text in texts:
            words = parts(text)
            places.extend(map(self.numbers.__getitem__, words))
            sizes.append(len(words))
        if len(self.numbers) > known:
            self.learn(list(islice(self.numbers, known, None)))
        places = np.array(places, dtype=np.int64)
        firsts, lengths = self.firsts[places], self.lengths[places]
        reached = np.r_[0, np.cumsum(lengths)]
        ids = self.ids[np.repeat(firsts - reached[:-1], lengths) + np.arange(reached[-1])]
        return ids, np.diff(reached[np.r_[0, np.cumsum(sizes, dtype=np.int64)]])


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this worker, which outlives single tasks."""
    return WordEncoder(vocabulary)
