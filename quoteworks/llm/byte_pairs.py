"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

Spark deals out the texts; each task cuts its texts into pieces (a word with
its leading space, a run of digits, of signs or of white space), looks up the
distinct ones it has not met before and encodes those with a recursive query
over token positions and the merge table: every step contracts a piece's
leftmost pair of lowest rank until no pair can merge.  Decoding joins the ids
with the vocabulary and puts the bytes together in order.

Token ids travel as packed little-endian unsigned 32-bit integers, the form
in which training jobs store them.  A null or empty text has no tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteworks.llm.text_arrays import LETTER, SPACE, blocks, char_kinds, code_points, parts, span_hashes

# Pieces kept by a worker between batches, bytes from which a piece counts as long,
# and what one query encodes or decodes at a time.
KNOWN_PIECES = 300_000
LONG_PIECE = 64
ENCODED_CHARS = 500_000
DECODED_TOKENS = 200_000
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

SHORT_PIECES = """
WITH RECURSIVE state(step, piece, tokens) AS (
    SELECT 0, piece, list(token ORDER BY spot) FROM positions GROUP BY piece
    UNION ALL
    SELECT s.step + 1, s.piece, s.tokens[1:b.spot - 1] || [b.id] || s.tokens[b.spot + 2:]
    FROM state s
    JOIN (
        SELECT piece, min(m.id::BIGINT * 65536 + p.spot) AS best,
               (best // 65536)::INT AS id, (best % 65536)::INT AS spot
        FROM (
            SELECT piece, unnest(tokens[:-2]) AS first, unnest(tokens[2:]) AS second,
                   unnest(range(1, len(tokens))) AS spot
            FROM state
        ) p
        JOIN merges m ON m.first = p.first AND m.second = p.second
        GROUP BY piece
    ) b ON b.piece = s.piece
)
SELECT piece, arg_max(tokens, step) AS tokens FROM state GROUP BY piece ORDER BY piece
"""

# A long piece contracts all places of its lowest-ranked pair in one step, every
# other one where they overlap; only the latest token of each position is kept.
LONG_PIECES = """
WITH RECURSIVE state(piece, spot, token) USING KEY (piece, spot) AS (
    SELECT piece, spot, token FROM positions
    UNION ALL
    SELECT piece, spot, CASE WHEN gone THEN NULL WHEN picked THEN id ELSE token END
    FROM (
        SELECT *, coalesce(lag(picked) OVER w, false) AS gone
        FROM (
            SELECT *, coalesce(id = best, false)
                   AND (row - coalesce(max(CASE WHEN id = best THEN NULL ELSE row END)
                        OVER (PARTITION BY piece ORDER BY spot ROWS UNBOUNDED PRECEDING), 0)) % 2 = 1 AS picked
            FROM (
                SELECT p.*, m.id, min(m.id) OVER (PARTITION BY piece) AS best
                FROM (
                    SELECT *, lead(token) OVER w AS second, row_number() OVER w AS row
                    FROM state WHERE token IS NOT NULL
                    WINDOW w AS (PARTITION BY piece ORDER BY spot)
                ) p
                LEFT JOIN merges m ON m.first = p.token AND m.second = p.second
            )
            WHERE best IS NOT NULL
        )
        WINDOW w AS (PARTITION BY piece ORDER BY spot)
    )
)
SELECT piece, list(token ORDER BY spot) AS tokens FROM state WHERE token IS NOT NULL GROUP BY piece ORDER BY piece
"""

DECODED = """
SELECT row, string_agg(v.characters, '' ORDER BY t.spot) AS characters
FROM tokens t JOIN vocabulary v ON v.id = t.id
GROUP BY row ORDER BY row
"""


def piece_starts(chars: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces begin: the vocabulary's split pattern, worked out for all texts at once.

    A run of letters, numbers or signs takes one space before it; white space
    before other text leaves its last character to itself or to the next run;
    an apostrophe takes s, t, m, d, re, ve or ll after it.
    """
    size = len(chars)
    if not size:
        return np.zeros(0, np.int64)
    kinds = char_kinds()[chars]
    text_start = np.zeros(size + 1, bool)
    text_start[bounds] = True
    run_start = text_start[:size].copy()
    run_start[1:] |= kinds[1:] != kinds[:-1]
    space = kinds == SPACE
    follows_text = np.zeros(size, bool)  # white space right before other text
    follows_text[:-1] = space[:-1] & ~space[1:] & ~text_start[1:size]
    takes_space = np.zeros(size, bool)
    takes_space[1:] = follows_text[:-1] & (chars[:-1] == 0x20)
    starts = (run_start & ~takes_space) | follows_text

    quotes = np.flatnonzero((chars == 0x27) & run_start & ~takes_space)
    padded = np.concatenate([chars, np.zeros(3, chars.dtype)])
    inside = ~np.concatenate([text_start, np.ones(3, bool)])
    one, two = padded[quotes + 1], padded[quotes + 2]
    single = np.isin(one, [ord(c) for c in "stmd"]) & inside[quotes + 1]
    double = np.zeros(len(quotes), bool)
    for ending in ("re", "ve", "ll"):
        double |= (one == ord(ending[0])) & (two == ord(ending[1]))
    double &= inside[quotes + 1] & inside[quotes + 2]
    ends = quotes + 1 + single + 2 * double
    cut = single | double
    starts[quotes[cut] + 1] = False
    ends = ends[cut]
    starts[ends[ends < size]] = True
    return np.flatnonzero(starts)


class BytePairs:
    """A vocabulary of ranked byte strings with its merge table in DuckDB."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.known: dict[int, bytes] = {}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self.ready: set[str] = set()

    def _merges(self) -> dict:
        """All ways to make a token of two others."""
        pairs = np.fromiter(
            (
                (self.ranks[token[:cut]], self.ranks[token[cut:]], rank)
                for token, rank in self.ranks.items()
                for cut in range(1, len(token))
                if token[:cut] in self.ranks and token[cut:] in self.ranks
            ),
            np.dtype((np.int32, 3)),
        )
        return dict(zip(("first", "second", "id"), pairs.T.copy()))

    def _vocabulary(self) -> dict:
        return {"id": list(self.ranks.values()), "characters": [t.decode("latin-1") for t in self.ranks]}

    def _need(self, name: str, columns: Callable[[], dict]) -> None:
        """Store a table when it is first used; a worker that only decodes has no merges."""
        if name not in self.ready:
            self.db.register("given", pa.table(columns()))
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.db.unregister("given")
            self.ready.add(name)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece."""
        self._need("merges", self._merges)
        packed = [self.ranks[p].to_bytes(4, "little") if p in self.ranks else b"" for p in pieces]
        for query, lengths in ((SHORT_PIECES, range(LONG_PIECE)), (LONG_PIECES, range(LONG_PIECE, 1 << 62))):
            rest = [i for i, p in enumerate(pieces) if not packed[i] and len(p) in lengths]
            if not rest:
                continue
            sizes = np.array([len(pieces[i]) for i in rest])
            joined = np.frombuffer(b"".join(pieces[i] for i in rest), np.uint8)
            spots = np.arange(len(joined)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            owner = np.repeat(np.arange(len(rest)), sizes)
            self.db.register("positions", pa.table({"piece": owner, "spot": spots, "token": self.byte_ids[joined]}))
            tokens = self.db.sql(query).to_arrow_table()["tokens"].combine_chunks()
            flat = tokens.flatten().to_numpy().astype("<u4")
            ends = np.cumsum(tokens.value_lengths().to_numpy())
            for i, start, end in zip(rest, np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist()):
                packed[i] = flat[start:end].tobytes()
        return packed

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text."""
        chars, bounds = code_points(texts)
        starts = piece_starts(chars, bounds)
        ends = np.append(starts[1:], len(chars))
        hashes, first, place = np.unique(span_hashes(chars, starts, ends), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.known.clear()
            new = range(len(keys))
        joined = "".join(t or "" for t in texts)
        spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist()) if len(new) else ()
        self.known.update(zip((keys[i] for i in new), self.merge([joined[a:b].encode("utf-8", "replace") for a, b in spans])))

        pieces = [self.known[key] for key in keys]
        sizes = np.array([len(p) // 4 for p in pieces], np.int64)
        flat = np.frombuffer(b"".join(pieces), "<u4")
        offsets = np.cumsum(sizes) - sizes
        counts = sizes[place]
        token_ends = np.concatenate([[0], np.cumsum(counts)])
        ids = flat[np.repeat(offsets[place] - token_ends[:-1], counts) + np.arange(token_ends[-1])]
        cuts = token_ends[np.searchsorted(starts, bounds)].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def decode(self, packed: list[bytes | None]) -> list[bytes]:
        """The bytes that each row's ids stand for."""
        self._need("vocabulary", self._vocabulary)
        ids = np.frombuffer(b"".join(p or b"" for p in packed), "<u4")
        rows = np.repeat(np.arange(len(packed)), [len(p or b"") // 4 for p in packed])
        self.db.register("tokens", pa.table({"row": rows, "spot": np.arange(len(ids)), "id": ids.astype(np.int32)}))
        found = self.db.sql(DECODED).to_arrow_table().to_pydict()
        decoded = [b""] * len(packed)
        for row, characters in zip(found["row"], found["characters"]):
            decoded[row] = characters.encode("latin-1")
        return decoded


@lru_cache(maxsize=1)
def _byte_pairs(rank_file: bytes) -> BytePairs:
    return BytePairs(rank_file)


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A rank file's content, a megabyte or so; a plain path is one on the driver's machine."""
    if ":/" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def _encoder(schema: T.StructType, vocabulary: Broadcast, text: str, ids: str) -> tuple[Step, T.StructType]:
    kept = [f for f in schema.fields if f.name not in (text, ids)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _byte_pairs(vocabulary.value)
        for batch in parts(batches):
            texts = batch.column(text).to_pylist()
            packed = [p for a, b in blocks(texts, ENCODED_CHARS) for p in model.encode(texts[a:b])]
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary())], [*(f.name for f in kept), ids])
        pa.default_memory_pool().release_unused()

    return encode, T.StructType([*kept, T.StructField(ids, T.BinaryType())])


def _decoder(schema: T.StructType, vocabulary: Broadcast, ids: str, decoded: str, model_of: Callable[[bytes], BytePairs]) -> tuple[Step, T.StructType]:
    kept = [f for f in schema.fields if f.name != decoded]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_of(vocabulary.value)
        for batch in parts(batches):
            packed = batch.column(ids).to_pylist()
            found = [x for a, b in blocks(packed, 4 * DECODED_TOKENS) for x in model.decode(packed[a:b])]
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.binary())], [*(f.name for f in kept), decoded])

    return decode, T.StructType([*kept, T.StructField(decoded, T.BinaryType())])


def encode_texts(df: DataFrame, rank_file: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace the column ``text`` by its packed token ids; other columns and repeated rows stay."""
    return df.mapInArrow(*_encoder(df.schema, df.sparkSession.sparkContext.broadcast(rank_file), text, ids))


def decode_ids(df: DataFrame, rank_file: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the packed ids stand for; null ids give no bytes."""
    vocabulary = df.sparkSession.sparkContext.broadcast(rank_file)
    # Nothing to remember between tasks, so idle workers stay small.
    return df.mapInArrow(*_decoder(df.schema, vocabulary, ids, decoded, BytePairs))


def encode_and_decode(df: DataFrame, rank_file: bytes, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``decode_ids`` of ``encode_texts``, both in the same Python worker.

    One after the other they would take two workers a core, each with a vocabulary of its own.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(rank_file)
    encode, encoded = _encoder(df.schema, vocabulary, text, ids)
    decode, schema = _decoder(encoded, vocabulary, ids, decoded, _byte_pairs)
    return df.mapInArrow(lambda batches: decode(encode(batches)), schema)


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Tokens of every document, with digests of the ids and of the text decoded from them."""
    return encode_and_decode(docs.select("doc_id", "text"), rank_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
