"""Token counts of a byte-level BPE vocabulary by a compiled finite-state transducer."""

from __future__ import annotations

import json
import os
import re
from functools import cache, reduce
from typing import NamedTuple

import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salvo.llm.common import documents, text_udf

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CHUNKS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[^\S \n]")
BYTES = [bytes([b]) for b in range(256)]
MOST_TRANSITIONS = 1_000_000
MOST_CHUNKS = 400_000
BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")
PART_CHARS = 1 << 16
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class StateMap(NamedTuple):
    """What a part of a text, cut anywhere, does to the transducer in whatever state it is entered.

    Only the text up to the first boundary, ``head``, is read differently in different
    states. A boundary leads all of them back to the first state; from there to the last
    boundary the part has ``count`` tokens, and ``tail`` leads to the state that the part ends in.
    Without a boundary, ``count`` is None and ``head`` is the whole part.
    """

    head: str
    count: int | None = None
    tail: str = ""


class TokenTransducer:
    """Reads the bytes of a piece of text; each transition carries the change of the token count.

    The count of a text's tokens is that of a shorter prefix plus one: the last
    token is the one suffix that may follow the last token of what stands before
    it. A state therefore holds, for each suffix of the bytes read that may still
    grow into a token, the last token before it and its token count against the
    present one. States and transitions are compiled when first met and then
    shared by all texts of a worker.
    """

    def __init__(self, tokenizer: dict):
        letters = byte_letters()

        def to_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.special = [t["content"] for t in tokenizer["added_tokens"]]
        self.has_boundaries = not any(re.search(r"\s", mark) for mark in self.special)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"])
        self.ranks = {(to_bytes(a), to_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.halves = {a + b: (a, b) for a, b in self.ranks}
        tokens = {to_bytes(t) for t in tokenizer["model"]["vocab"] if t not in self.special}
        self.tokens = {t: t for t in tokens}
        self.growing = {p: p for p in (token[:n] for token in tokens for n in range(1, len(token)))}
        self.edges = cache(self._edges)
        self.counts: dict[str, int] = {}
        self._restart()

    def _restart(self) -> None:
        start = ((b"", b"", 0),)
        self.states = {start: 0}
        self.contents = [start]
        self.entries: dict[tuple, tuple] = {}
        self.moves: dict[int, int] = {}

    def _edges(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The tokens that were at one end (0: left, 1: right) while ``token`` was merged, each with the rank that ended it."""
        out, ended = [(token, len(self.ranks))], 0
        while halves := self.halves.get(token):
            ended, token = self.ranks[halves], halves[side]
            out.append((token, ended))
        return out

    def _may_follow(self, before: bytes, token: bytes) -> bool:
        """Whether no merge joins the end of one token to the start of the next while both are being built.

        Of merges with the same rank, the one further left comes first.
        """
        if not before:
            return True
        never = len(self.ranks)
        for left, left_ended in self.edges(before, 1):
            for right, right_ended in self.edges(token, 0):
                rank = self.ranks.get((left, right), never)
                if rank < left_ended and rank <= right_ended and rank < never:
                    return False
        return True

    def _compile(self, state: int, byte: int) -> int:
        """The move for a byte not yet met in a state: the next state's number times 256, plus the change of the count plus 128."""
        one = BYTES[byte]
        grown = [(suffix + one, last, count) for suffix, last, count in self.contents[state]]
        token, change = next((s, n + 1) for s, last, n in grown if s in self.tokens and self._may_follow(last, s))
        kept = [(self.growing[s], last, n - change) for s, last, n in grown if s in self.growing]
        after = tuple([self.entries.setdefault(e, e) for e in (*kept, (b"", self.tokens[token], 0))])
        number = self.states.setdefault(after, len(self.contents))
        if number == len(self.contents):
            self.contents.append(after)
        move = self.moves[state << 8 | byte] = number << 8 | change + 128
        return move

    def count_piece(self, piece: str) -> int:
        """Tokens of one piece of the tokenizer's split; the transducer starts afresh for each."""
        state = total = 0
        data = piece.encode()
        for byte in data:
            move = self.moves.get(state << 8 | byte) or self._compile(state, byte)
            state = move >> 8
            total += move & 255
        if len(self.moves) > MOST_TRANSITIONS:
            self._restart()
        return total - 128 * len(data)

    def count_chunk(self, chunk: str) -> int:
        """Tokens of a chunk not counted before; frequent chunks come early and are remembered."""
        count = sum(map(self.count_piece, PIECES.findall(chunk)))
        if len(self.counts) < MOST_CHUNKS:
            self.counts[chunk] = count
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; each special string in it is one token.

        The text is cut into chunks before each blank that follows a non-blank. No
        token crosses such a point, so the transducer is back in its first state
        there: the state map of a chunk has a single entry, maps compose by adding
        their counts in any order, and the map of a repeated chunk is reused.
        """
        if not text:
            return 0
        parts = [text]
        for mark in self.special:
            parts = [p for part in parts for p in part.split(mark)]
        total, known = len(parts) - 1, self.counts.get
        for part in parts:
            if OTHER_SPACE.search(part):
                total += sum(map(self.count_piece, PIECES.findall(part)))
                continue
            for chunk in CHUNKS.findall(part):
                count = known(chunk)
                total += self.count_chunk(chunk) if count is None else count
        return total


    def state_map(self, part: str) -> StateMap:
        """The map of one part of a text."""
        cuts = [m.start() for m in BOUNDARY.finditer(part)] if self.has_boundaries else []
        if not cuts:
            return StateMap(part)
        return StateMap(part[: cuts[0]], self.count(part[cuts[0] : cuts[-1]]), part[cuts[-1] :])

    def compose(self, one: StateMap, two: StateMap) -> StateMap:
        """The map of two neighbouring parts together; the order of composing makes no difference."""
        if one.count is None:
            return StateMap(one.head + two.head, two.count, two.tail)
        if two.count is None:
            return StateMap(one.head, one.count, one.tail + two.head)
        return StateMap(one.head, one.count + self.count(one.tail + two.head) + two.count, two.tail)

    def tokens_from_start(self, whole: StateMap) -> int:
        """Tokens of a whole text, entered in the first state."""
        return self.count(whole.head) + (whole.count or 0) + self.count(whole.tail)


@cache
def _transducer(name: str) -> TokenTransducer:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return TokenTransducer(json.load(file))


def with_token_counts(docs: DataFrame, tokenizer_path: str, part_chars: int = PART_CHARS) -> DataFrame:
    """``docs`` with ``n_tokens``, exactly as the tokenizer's own library counts them without added tokens.

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer; Spark ships
    it to the executors. Texts of more than ``part_chars`` characters are cut at fixed
    places, so that many tasks share one long text. Null and empty texts have no tokens, repeated rows
    stay, an empty table stays empty; a column of the result's name is replaced.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    count = text_udf(lambda text: _transducer(name).count(text), "long")
    docs = docs.drop("n_tokens")
    is_long = F.coalesce(F.length("text") > part_chars, F.lit(False))
    keyed = docs.where(is_long).select(F.struct("*").alias("row"), F.sha2("text", 256).alias("key"))
    counted = keyed.join(long_text_counts(docs.where(is_long), name, part_chars), "key").select("row.*", "n_tokens")
    return docs.where(~is_long).withColumn("n_tokens", count("text")).unionByName(counted)


def long_text_counts(docs: DataFrame, name: str, part_chars: int) -> DataFrame:
    """``key`` (SHA-256) and ``n_tokens`` of each different text, from the state maps of its parts.

    Runs of parts are composed first and their maps then once more, so no task reads a whole text again.
    """
    fields = "head string, count long, tail string"
    read = text_udf(lambda part: _transducer(name).state_map(part), f"struct<{fields}>")

    def composed(maps: list) -> StateMap:
        return reduce(_transducer(name).compose, (StateMap(*m[1]) for m in sorted(maps, key=lambda m: m[0])))

    join_run = text_udf(composed, f"struct<{fields}>")
    total = text_udf(lambda maps: _transducer(name).tokens_from_start(composed(maps)), "long")
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{part_chars}}}"), F.lit(0))
    parts = docs.select(F.sha2("text", 256).alias("key"), F.posexplode(cut).alias("at", "part"))
    once = parts.groupBy("key", "at").agg(F.first("part").alias("part"))
    maps = once.select("key", "at", read("part").alias("map"))
    runs = maps.groupBy("key", F.expr("at div 256").alias("run")).agg(F.collect_list(F.struct("at", "map")).alias("maps"))
    joined = runs.select("key", F.struct("run", join_run("maps").alias("map")).alias("run"))
    return joined.groupBy("key").agg(F.collect_list("run").alias("maps")).select("key", total("maps").alias("n_tokens"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return with_token_counts(documents(spark, folder).select("doc_id", "text"), path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
