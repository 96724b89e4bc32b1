"""Encoding texts with a public BPE vocabulary, exactly, by dynamic programming over prefixes.

Merging pairs by rank gives every prefix of a word one token sequence, so one last token. The
tokens that end at a position come from an automaton over all tokens (longest first); the first
that is compatible with the last token of the prefix before it is the last token of this prefix.
Two tokens are compatible if merging their joined symbols by rank leaves the border between them
alone. The last tokens of all prefixes, followed back from the end of the word, are its encoding.

The vocabulary is a ``tokenizers`` JSON file of a lower-casing BPE with word ends: words are
contractions, runs of letters, single digits, or runs of other characters; white space is dropped.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
#: Words, runs of text between white space, and pairs of tokens that a worker remembers before it starts anew.
REMEMBERED_WORDS, REMEMBERED_RUNS, REMEMBERED_PAIRS = 150_000, 100_000, 300_000
#: Longer words and runs are not remembered, so that memory is bounded in bytes.
REMEMBERED_CHARS = 100
#: Word pieces after lower-casing, as the vocabulary file's split pattern has them.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
WHITE_SPACE = regex.compile(r"\s+")
#: Control characters that only Python's own splitting takes for white space.
INFORMATION_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Added to the last symbol's code, so that a symbol at the end of a word is one of its own.
LAST = 0x10000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(own)]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(others)}


class Encoder:
    """Encodes and decodes with one vocabulary; tables are built when first needed."""

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def names(self) -> list[str | None]:
        """Each id's token as it stands in the vocabulary."""
        spec = json.loads(self.definition)
        ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        names: list[str | None] = [None] * (max(ids.values()) + 1)
        for name, i in ids.items():
            names[i] = name
        return names

    @cached_property
    def specials(self) -> tuple[regex.Pattern | None, dict[str, int]]:
        """Tokens that are cut out of the text before anything else."""
        ids = {t["content"]: t["id"] for t in json.loads(self.definition)["added_tokens"]}
        longest_first = sorted(ids, key=len, reverse=True)
        return (regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if ids else None), ids

    @staticmethod
    def _symbols(name: str) -> str:
        """A token's symbols, one character each."""
        body = name.removesuffix(WORD_END) if name != WORD_END else name
        return body[:-1] + chr(ord(body[-1]) + LAST) if body != name else name

    @cached_property
    def merges(self) -> tuple[dict[tuple[int, int], int], dict[int, tuple[int, int]], dict[int, int]]:
        """Rank of each pair, the pair behind each merged token, and that token's rank."""
        model = json.loads(self.definition)["model"]
        vocab, ranks, parts, rank_of = model["vocab"], {}, {}, {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[left], vocab[right]
            token = vocab[left + right]
            ranks.setdefault(pair, rank)
            if token not in parts:
                parts[token], rank_of[token] = pair, rank
        return ranks, parts, rank_of

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts that lie at one edge of a token, outermost first (side 0: its left edge, 1: its
        right), each with the rank at which it is merged into something larger."""
        _, parts, rank_of = self.merges
        edge, until = [(token, float("inf"))], float("inf")
        while token in parts:
            until, token = rank_of[token], parts[token][side]
            edge.append((token, until))
        return edge

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the symbols of both tokens in a row leaves them as these two tokens.

        They are joined instead if some part at the right edge of ``left`` and some part at the left
        edge of ``right`` form a pair that is merged while both exist. Equal pairs merge from left to
        right, so a merge inside ``left`` comes first and one inside ``right`` too late.
        """
        ranks = self.merges[0]
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = ranks.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    @cached_property
    def automaton(self) -> tuple[list[dict[str, int]], list[int], list[tuple[tuple[int, int], ...]]]:
        """Steps, fall-backs, and for each state the tokens that end there as (length, id), longest first."""
        vocab = json.loads(self.definition)["model"]["vocab"]
        steps, own = [{}], {}
        for name, token in vocab.items():
            state, symbols = 0, self._symbols(name)
            for c in symbols:
                if c not in steps[state]:
                    steps[state][c] = len(steps)
                    steps.append({})
                state = steps[state][c]
            own[state] = (len(symbols), token)
        falls: list[int] = [0] * len(steps)
        ends: list[tuple[tuple[int, int], ...]] = [()] * len(steps)
        queue = [0]
        for state in queue:
            for c, then in steps[state].items():
                if state:
                    back = falls[state]
                    while back and c not in steps[back]:
                        back = falls[back]
                    falls[then] = steps[back].get(c, 0)
                ends[then] = ((own[then],) if then in own else ()) + ends[falls[then]]
                queue.append(then)
        return steps, falls, ends

    @cached_property
    def _known_pairs(self) -> dict[tuple[int, int], bool]:
        return {}

    def encode_symbols(self, symbols: str) -> tuple[int, ...]:
        """The token ids of one word, given as its symbols."""
        steps, falls, ends = self.automaton
        known, compatible = self._known_pairs, self.compatible
        if len(known) >= REMEMBERED_PAIRS:
            known.clear()
        last, length, state, n = array("i", [-1]), array("i", [0]), 0, 0
        for c in symbols:
            n += 1
            there = steps[state].get(c)
            while there is None:
                if not state:
                    raise ValueError(f"the vocabulary has no token for the symbol {c!r}")
                state = falls[state]
                there = steps[state].get(c)
            state = there
            for size, token in ends[state]:
                if size < n:
                    pair = last[n - size], token
                    fits = known.get(pair)
                    if fits is None:
                        fits = known[pair] = compatible(*pair)
                    if not fits:
                        continue
                last.append(token)
                length.append(size)
                break
        ids, at = [], len(symbols)
        while at:
            ids.append(last[at])
            at -= length[at]
        return tuple(reversed(ids))

    @cached_property
    def _byte_map(self) -> list[str]:
        symbols = byte_symbols()
        return [symbols[b] for b in range(256)]

    @cached_property
    def _words(self) -> dict[str, tuple[int, ...]]:
        return {}

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The token ids of one piece of text without white space, already in lower case."""
        found = self._words.get(word)
        if found is None:
            # Printable ASCII characters are their own symbols.
            plain = word.isascii() and word.isprintable()
            symbols = word if plain else "".join(map(self._byte_map.__getitem__, word.encode()))
            found = self.encode_symbols(symbols[:-1] + chr(ord(symbols[-1]) + LAST))
            if len(self._words) >= REMEMBERED_WORDS:
                self._words.clear()
            if len(word) <= REMEMBERED_CHARS:
                self._words[word] = found
        return found

    @cached_property
    def _runs(self) -> dict[str, tuple[int, ...]]:
        return {}

    def encode_run(self, run: str) -> tuple[int, ...]:
        """The token ids of text without white space, with special tokens it spells out kept as such."""
        specials, ids_of = self.specials
        ids: list[int] = []
        for part in specials.split(run) if specials else [run]:
            if part in ids_of:
                ids.append(ids_of[part])
                continue
            if not part.isascii():
                # Sigma has two lower-case forms; the vocabulary's rule knows the usual one only.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            for word in PIECES.findall(part.lower()):
                ids += self._words.get(word) or self.encode_word(word)
        found = tuple(ids)
        if len(self._runs) >= REMEMBERED_RUNS:
            self._runs.clear()
        if len(run) <= REMEMBERED_CHARS:
            self._runs[run] = found
        return found

    def encode(self, text: str) -> list[int]:
        """The token ids of a whole text."""
        ids: list[int] = []
        runs = self._runs
        for run in text.split() if not INFORMATION_SEPARATORS.search(text) else WHITE_SPACE.split(text):
            ids += runs.get(run) or self.encode_run(run)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens as the vocabulary writes them, with a space between any two."""
        return " ".join(map(self.names.__getitem__, ids))


def read_vocabulary(path: str) -> Encoder:
    """The encoder for a ``tokenizers`` JSON file (read on the Spark driver; a few megabytes)."""
    with open(path, encoding="utf-8") as file:
        return Encoder(file.read())


def _shared(encoder: Encoder, docs: DataFrame):
    """A function that gives, in a worker, the encoder with what the worker has learnt so far.

    The vocabulary is broadcast; a worker keeps the broadcast value from task to task, and with it
    the encoder built there, so tables and remembered words are made once for each worker.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": encoder.definition})

    def get() -> Encoder:
        held = broadcast.value
        if "encoder" not in held:
            held["encoder"] = Encoder(held["definition"])
        return held["encoder"]

    return get


def add_token_ids(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """The documents with column token_ids: array<int>, from their column text.

    A null or empty text, or one of white space only, has no tokens. A column token_ids is replaced.
    """
    shared = _shared(encoder, docs)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        to_ids = shared().encode
        for texts in batches:
            ids, ends = array("i"), [0]
            for text in texts:
                ids.extend(to_ids(text.as_py() or ""))
                ends.append(len(ids))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()))

    return docs.withColumn("token_ids", encode.asNondeterministic()("text"))


def add_decoded_text(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """The documents with column decoded: the text that their column token_ids stands for.

    No ids, or null, give an empty text. A column decoded is replaced.
    """
    shared = _shared(encoder, docs)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        to_text = shared().decode
        for rows in batches:
            yield pa.array((to_text(ids.as_py() or []) for ids in rows), pa.string(), size=len(rows))

    return docs.withColumn("decoded", decode.asNondeterministic()("token_ids"))


def add_tokens_and_text(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """The documents with columns token_ids and decoded, as the two functions above give them.

    Both come from one pass, so each task needs one Python worker with one set of tables, not two.
    Columns of these names are replaced.
    """
    shared = _shared(encoder, docs)

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held = shared()
        for texts in batches:
            ids, ends, decoded = array("i"), [0], []
            for text in texts:
                own = held.encode(text.as_py() or "")
                ids.extend(own)
                ends.append(len(ids))
                decoded.append(held.decode(own))
            values = pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32())
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["token_ids", "decoded"])

    columns = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    rows = docs.select(F.struct(*columns).alias("row"), encode.asNondeterministic()("text").alias("found"))
    return rows.select(*[F.col("row")[c].alias(c) for c in columns], "found.token_ids", "found.decoded")
