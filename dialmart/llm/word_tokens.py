"""Encoding whole texts with a word-splitting tokenizer, each distinct word once.

The tokenizer must drop white space and split at it, so that a text's ids are
its words' ids in order.  Natural text repeats its words; the library then only
sees each word the first time, which is several times faster than whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialmart.llm.remembered import RememberedIds
from dialmart.llm.text import Words, run_sums

#: Characters of distinct words a worker remembers before it starts afresh.
REMEMBERED = 8 << 20


#: Ends the last token of a word.
WORD_END = "</w>"
#: A word of Latin letters, with or without a closing mark that the tokenizer
#: parts from it.  The capital dotted I is left out: it turns into two characters.
PLAIN = "^[A-Za-zÀ-ÖØ-öø-įı-ɏ]+[.,]?$"
#: Plain words encoded in one go.
TOGETHER = 200


class WordEncoder:
    """Ids of texts under a tokenizer file; ``end_id`` closes every text.

    Words of letters are looked up in lower case and without a closing full stop
    or comma, since the tokenizer treats them so; most new words are then known.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        whole, *parts = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in ("Ab\ncd.", "ab", "cd", "."))
        if whole != sum(parts, []):
            raise ValueError("the tokenizer does not encode words apart and in lower case")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known = RememberedIds([end_id], REMEMBERED)

    def entries(self, words: pa.Array) -> np.ndarray:
        """Entries of the words, new ones being encoded first.  Plain words are
        encoded many at once; the ids that close a word tell them apart."""
        every = words.to_pylist()
        new = [w for w in every if w not in self.known.entries]
        plain = pc.match_substring_regex(pa.array(new, pa.string()), PLAIN).to_pylist()
        alone = [w for w, p in zip(new, plain) if not p or w[-1] in ".,"]
        if alone:
            self.known.add(alone, [x.ids for x in self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)])
        joined = [w for w, p in zip(new, plain) if p and w[-1] not in ".,"]
        if joined:
            texts = [" ".join(joined[k:k + TOGETHER]) for k in range(0, len(joined), TOGETHER)]
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.concatenate([np.array(x.ids, np.int32) for x in found])
            self.known.add_runs(joined, ids, np.diff(np.flatnonzero(self.closes[ids]), prepend=-1))
        return self.known.find(every)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and each text's number of ids.  An empty
        text has the end id alone."""
        self.known.make_room()
        words = Words(texts)
        plain = pc.match_substring_regex(words.vocabulary, PLAIN)
        stems = pc.if_else(plain, pc.ascii_lower(pc.ascii_rtrim(words.vocabulary, ".,")), words.vocabulary)
        stems = stems.dictionary_encode()
        marks = self.entries(pa.array(["", ".", ","]))
        mark = np.zeros(len(words.vocabulary), np.int64)
        for k, sign in enumerate(".,", 1):
            mark[pc.and_(plain, pc.ends_with(words.vocabulary, sign)).to_numpy(zero_copy_only=False)] = k
        runs = np.stack([self.entries(stems.dictionary)[stems.indices.to_numpy()], marks[mark]], 1)
        sizes = 2 * words.counts + 1
        entries = np.zeros(int(sizes.sum()), np.int64)  # entry 0 is the end id
        inside = np.ones(len(entries), bool)
        inside[np.cumsum(sizes) - 1] = False
        entries[inside] = runs[words.codes].ravel()
        ids, counts = self.known.read(entries)
        return ids, run_sums(counts, sizes)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    """The worker's encoder, kept from task to task with the words it knows."""
    return WordEncoder(tokenizer_file, end_id)
