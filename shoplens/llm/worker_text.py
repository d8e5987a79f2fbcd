"""Token ids of whole texts, word by word, for use inside tasks.

The byte-pair tokenizers used here never join characters across a single space
or line break between two other characters. So a text's ids are the ids of its
words in a row, and a word that was met before need not be encoded again. Nor do
they join a letter and a single punctuation mark after it. Words are split and
numbered by column and their ids gathered from one pool, so Python handles only
words it hasn't met. Texts with other white space around words, or with the
string of a special token, are encoded in one piece.
"""

from __future__ import annotations

import itertools
import os
import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoplens.functions.workers import ship_by_value

MOST_WORDS = 1_500_000
ROWS = 2500  # texts encoded at a time
MARKS = [".", ",", ";", ":", "!", "?"]
NOTHING, LINE_BREAK, FIRST_MARK = 0, 1, 2  # numbers of the first entries of the pool


class WordEncoder:
    """Encodes texts as a tokenizer file of the ``tokenizers`` library does without adding special tokens.

    The string of a special token within a text becomes that token, as in the library.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True  # for words, which never hold such a token's string
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        one, spaced, lower, upper = ([e.ids for e in self.plain.encode_batch_fast(texts, add_special_tokens=False)]
                                     for texts in (["a", "1", "."], [" a", " 1", " ."], ["ab"], ["Ab"]))
        self.space = "" if one == spaced else " "  # what tells later words from a line's first one
        self.any_case = lower == upper
        self._forget()

    def _forget(self) -> None:
        """The pool holds ids of numbered entries, which end at ``ends``; ``known`` are the entries' texts."""
        self.pool, self.ends, self.known = np.empty(0, np.uint32), np.empty(0, np.int64), pa.array([], pa.string())
        self._encode_new(pa.array(["", "\n", *MARKS]))

    def _add(self, ids: np.ndarray, ends: np.ndarray) -> None:
        self.ends = np.concatenate([self.ends, ends + len(self.pool)])
        self.pool = np.concatenate([self.pool, ids])

    def _add_encoded(self, tokenizer, texts: list[str]) -> None:
        for at in range(0, len(texts), 10_000):
            found = [e.ids for e in tokenizer.encode_batch_fast(texts[at:at + 10_000], add_special_tokens=False)]
            ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            self._add(np.fromiter(itertools.chain.from_iterable(found), np.uint32, ends[-1]), ends)

    def _encode_new(self, texts: pa.Array) -> None:
        self._add_encoded(self.plain, texts.to_pylist())
        self.known = pa.concat_arrays([self.known, texts])

    def _gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of numbered entries in a row, and where each entry's ids end."""
        sizes = np.diff(self.ends, prepend=0)[numbers]
        after = np.cumsum(sizes)
        return self.pool[np.repeat(self.ends[numbers] - after, sizes) + np.arange(sizes.sum())], after

    def _numbers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of entries, and which of the texts are none. Each call hashes all known texts, so there are few."""
        found = pc.index_in(texts, value_set=self.known)
        return found.fill_null(NOTHING).to_numpy().copy(), found.is_null().to_numpy(zero_copy_only=False)

    def _learn(self, words: pa.Array) -> None:
        """Encode distinct words not met before, from their stem and a mark or a line break at its ends."""
        broken = pc.starts_with(words, "\n")
        bodies = pc.if_else(broken, pc.utf8_slice_codeunits(words, 1), words)
        marks = pc.index_in(pc.utf8_slice_codeunits(bodies, -1), value_set=pa.array(MARKS))
        short = pc.utf8_slice_codeunits(bodies, 0, -1)
        marked = pc.and_(marks.is_valid(), pc.utf8_is_alpha(pc.utf8_ltrim(short, " ")))
        stems = pc.if_else(marked, short, bodies)
        coded = stems.dictionary_encode()
        numbers, unmet = self._numbers(coded.dictionary)
        new = coded.dictionary.filter(pa.array(unmet))
        numbers[unmet] = len(self.known) + np.arange(len(new))
        self._encode_new(new)
        made = pc.invert(pc.is_in(words, value_set=new))
        parts = np.stack([np.where(broken, LINE_BREAK, NOTHING), numbers[coded.indices.to_numpy()],
                          np.where(marked, marks.fill_null(0).to_numpy() + FIRST_MARK, NOTHING)], axis=1)
        ids, ends = self._gather(parts[made.to_numpy(zero_copy_only=False)].ravel())
        self._add(ids, ends[2::3])
        self.known = pa.concat_arrays([self.known, words.filter(made)])

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids end. ``end`` follows every text; null counts as empty."""
        if len(self.known) > MOST_WORDS:
            self._forget()
        texts = texts.fill_null("")
        lower = pc.ascii_lower(texts)
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(lower, token).to_numpy(zero_copy_only=False)
        cased = pc.if_else(pc.string_is_ascii(texts), lower, texts) if self.any_case else texts
        words = pc.split_pattern(pc.replace_substring(cased, "\n", " \n"), " ")
        borders = words.offsets.to_numpy() - words.offsets[0].as_py()
        row = np.repeat(np.arange(len(texts)), np.diff(borders))
        found = words.flatten().dictionary_encode()
        order, names = found.indices.to_numpy().astype(np.int64), found.dictionary
        bodies = pc.if_else(pc.starts_with(names, "\n"), pc.utf8_slice_codeunits(names, 1), names)
        apart = pc.or_(pc.equal(bodies, ""), pc.not_equal(bodies, pc.utf8_trim_whitespace(bodies)))
        whole[row[apart.to_numpy(zero_copy_only=False)[order]]] = True

        first = names.take(pa.array(order[borders[:-1]]))
        later = pc.if_else(pc.starts_with(names, "\n"), names, pc.binary_join_element_wise(self.space, names, ""))
        pieces = pa.concat_arrays([later, first])
        numbers, unmet = self._numbers(pieces)
        new, met = pieces.filter(pa.array(unmet)), len(self.known)
        self._learn(new.unique())
        numbers[unmet] = met + pc.index_in(new, value_set=self.known.slice(met)).to_numpy()
        order = numbers[order].astype(np.int64)
        order[borders[:-1]] = numbers[len(names):]

        kept = len(self.ends), len(self.pool)  # what follows is not remembered
        order[whole[row]] = NOTHING
        order[borders[:-1][whole]] = len(self.ends) + np.arange(np.count_nonzero(whole))
        self._add_encoded(self.tokenizer, texts.filter(pa.array(whole)).to_pylist())
        if end is not None:
            order = np.insert(order, borders[1:], len(self.ends))
            self._add(np.array([end], np.uint32), np.array([1]))
            borders = borders + np.arange(len(borders))
        ids, ends = self._gather(order)
        self.ends, self.pool = self.ends[:kept[0]], self.pool[:kept[1]]
        return ids, np.append(0, ends)[borders[1:]]

    def encode_parts(self, batch: pa.RecordBatch, text: int, end: int | None = None
                     ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """A batch in parts of bounded length, each with the ids of column ``text`` as ``encode`` gives them."""
        for at in range(0, batch.num_rows, ROWS):
            rows = batch.slice(at, ROWS)
            yield rows, *self.encode(rows.column(text), end)


def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its known words from task to task.

    Functions shipped by value get fresh globals with every task, so the
    encoders hang on a module of their own.
    """
    store = sys.modules.setdefault("shoplens_worker_encoders", types.ModuleType("shoplens_worker_encoders"))
    if path not in store.__dict__:
        store.__dict__[path] = WordEncoder(path)
    return store.__dict__[path]


ship_by_value(__name__)
