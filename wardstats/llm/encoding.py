"""Token ids of whole texts, encoded through a cache of words.

The tokenizers' BPE never merges across the start of a word, so a text's ids
are those of its words in turn. Most words repeat; each worker keeps their ids
and asks the tokenizer only for words it does not know.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from wardstats.llm.corpus import kept_by_worker

#: Unicode's White_Space characters, which the tokenizers' patterns call \s.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or white space that stands before none.
SPACED_WORDS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: White space at an end of a word that was cut out between single spaces.
LOOSE_SPACE = re.compile(f"^(?!\n)[{SPACE}]|^\n[{SPACE}]|[{SPACE}]$|^$")
#: Marks that are, together, a piece of their own after letters and before white space.
MARKS = string.punctuation
#: Words that a worker keeps; beyond that it drops the less used half.
CACHE_WORDS = 600_000
#: Texts to encode at once: the more, the fewer words have to be looked up.
ENCODED_ROWS = 1024


class _ByteLetters(dict):
    """For str.translate: a character as byte-level vocabularies spell its UTF-8 bytes."""

    spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code):
        self[code] = spelled = self.spell.pre_tokenize_str(chr(code))[0][0]
        return spelled


class _Rows(dict):
    """Numbers words in the order they are first asked for."""

    def __init__(self, words=()):
        super().__init__(zip(words, range(len(words))))
        self.new: list = []

    def __missing__(self, word):
        self[word] = row = len(self)
        self.new.append(word)
        return row


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all spans, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class TextEncoder:
    """Ids of many texts at once, without special tokens around them.

    ``keeps_space`` tells whether the tokenizer encodes white space, as
    byte-level BPE does, or drops it and the case.
    """

    def __init__(self, tokenizer_file: str, keeps_space: bool, cache_words: int = CACHE_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A word of letters alone is one piece, so it goes to the model as it is spelled there.
        self.letters, self.spelling = Tokenizer(self.tokenizer.model), _ByteLetters()
        self.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.keeps_space, self.cache_words = keeps_space, cache_words
        self.rows = _Rows()
        self.ids, self.starts, self.lengths, self.uses, self.loose = np.empty(0, np.uint32), *np.empty((3, 0), np.int64), np.empty(0, bool)

    def _words(self, texts: pa.Array) -> pa.ListArray:
        if not self.keeps_space:
            return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        # A word stands for itself with a space before it, unless it begins
        # with a line break. The one put before the text is dropped again.
        return pc.split_pattern(pc.binary_join_element_wise("\n", pc.replace_substring(texts, "\n", " \n"), ""), " ")

    def _exact_words(self, text: str) -> list:
        """The same for texts with several white-space characters in a row; tuples stand for just themselves."""
        return [w[1:] if w[0] == " " and not w[-1].isspace() else (w,) for w in SPACED_WORDS.findall(text)]

    def _plain(self, word) -> str:
        if isinstance(word, tuple):
            return word[0]
        return f" {word}" if self.keeps_space and not word.startswith("\n") else word

    def _spelled(self, stem: str) -> str:
        """Letters, without a line break before them, as the vocabulary spells them."""
        before = ""
        if not self.keeps_space:
            stem = stem.lower() if stem.isascii() else self.normalizer.normalize_str(stem)
        elif stem[0] == "\n":
            stem = stem[1:]
        else:
            before = self.spelling[ord(" ")]
        return before + (stem if stem.isascii() else stem.translate(self.spelling))

    def _encode(self, words: list) -> tuple[list[bytes], list[bool]]:
        """Ids of new words, and which have white space that does not belong to them.

        Words of the same letters with different marks after them share the letters' encoding.
        """
        stems = [w.rstrip(MARKS) if isinstance(w, str) else "" for w in words]
        regular = [s.isalpha() or s[:1] == "\n" and s[1:].isalpha() for s in stems]
        known = len(self.starts)
        new = [s for s in dict.fromkeys(compress(stems, regular)) if self.rows.get(s, known) >= known]
        found = dict(zip(new, self._ids(self.letters, map(self._spelled, new))))
        tails = list({w[len(s) :] for w, s in zip(compress(words, regular), compress(stems, regular))})
        marks = dict(zip(tails, self._ids(self.tokenizer, tails)))
        line_break = self._ids(self.tokenizer, ["\n"])[0]
        others = iter(self._ids(self.tokenizer, [self._plain(w) for w, r in zip(words, regular) if not r]))

        def ids_of(stem: str) -> bytes:
            if stem in found:
                return line_break + found[stem] if stem[0] == "\n" else found[stem]
            row = self.rows[stem]
            return self.ids[self.starts[row] : self.starts[row] + self.lengths[row]].tobytes()

        ids = [ids_of(s) + marks[w[len(s) :]] if r else next(others) for w, s, r in zip(words, stems, regular)]
        loose = [not r and self.keeps_space and isinstance(w, str) and bool(LOOSE_SPACE.search(w)) for w, r in zip(words, regular)]
        return ids, loose

    @staticmethod
    def _ids(tokenizer: Tokenizer, texts) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]

    def _learn(self) -> None:
        new, self.rows.new = self.rows.new, []
        found, loose = self._encode(new)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.ids = np.append(self.ids, np.frombuffer(b"".join(found), np.uint32))
        self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        self.loose = np.append(self.loose, np.array(loose, bool))

    def _forget(self) -> None:
        kept = np.flatnonzero(self.uses > np.median(self.uses))
        words = list(self.rows)
        self.rows = _Rows([words[i] for i in kept.tolist()])
        self.ids = self.ids[_spans(self.starts[kept], self.lengths[kept])]
        self.lengths, self.uses, self.loose = self.lengths[kept], self.uses[kept] // 2, self.loose[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _look_up(self, words: list) -> np.ndarray:
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        if self.rows.new:
            self._learn()
        return rows

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text."""
        if len(self.rows) > self.cache_words:
            self._forget()
        words = self._words(texts)
        distinct = words.flatten().dictionary_encode()
        rows = self._look_up(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())[distinct.indices.to_numpy()]
        sizes = pc.list_value_length(words).to_numpy().astype(np.int64)
        exact = np.zeros(len(texts), bool)
        if self.loose[rows].any():
            exact = np.logical_or.reduceat(self.loose[rows], np.cumsum(sizes) - sizes)
            found = [self._exact_words(t) for t in texts.filter(pa.array(exact)).to_pylist()]
            regular = rows[~np.repeat(exact, sizes)]
            sizes[exact] = list(map(len, found))
            own = np.repeat(exact, sizes)
            rows = np.empty(len(own), np.int64)
            rows[~own], rows[own] = regular, self._look_up([w for words in found for w in words])
        self.uses += np.bincount(rows, minlength=len(self.uses))
        starts, lengths = self.starts[rows], self.lengths[rows]
        ends = np.cumsum(sizes)
        if self.keeps_space:
            starts[(ends - sizes)[~exact]] += 1
            lengths[(ends - sizes)[~exact]] -= 1
        counts = np.diff(np.append(0, np.cumsum(lengths))[np.append(0, ends)])
        return self.ids[_spans(starts, lengths)], counts


def text_encoder(tokenizer_file: str, keeps_space: bool) -> TextEncoder:
    """The worker's encoder for a tokenizer, kept between its tasks."""
    return kept_by_worker(TextEncoder, tokenizer_file, keeps_space)


def append_id(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text's own."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1
