"""SentencePiece encoding and decoding of whole texts with byte-pair models.

Texts are encoded many at a time.  The distinct words of a batch are joined to one text
and indexed by a suffix array; a binary search per piece gives the range of all its
occurrences.  These are the edges of a graph over the positions of the text.  Relaxed in
the order of their ends, they leave one path per word: an edge extends a path if
byte-pair merging would leave its piece and the last one on the path apart.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketlake.llm.staging import tidy
from marketlake.session import ship_package

BLANK = "▁"  # how pieces write a space
PACK = 5  # characters per key of the suffix array
CHARS = 75_000  # distinct text indexed at a time
TEXTS = 1_000_000  # bytes of whole texts whose words are collected together
NEVER = np.int64(1) << 40
MEMO = 1 << 20


@dataclass
class PieceModel:
    """Tables of a byte-pair model.  Nodes are its pieces and, behind them, characters without a piece."""

    pieces: list[str]       # text of every node
    size: int               # how many nodes are pieces
    rank: np.ndarray        # order in which merges happen; -1 for characters
    left: np.ndarray        # the two nodes that each node is merged from
    right: np.ndarray
    due: np.ndarray         # when a node is complete: the largest rank within it
    usable: np.ndarray      # nodes that merging their own text gives
    pairs: np.ndarray       # sorted keys of two nodes that merge, and what they give
    merged: np.ndarray
    blanks: dict[str, int]  # runs of blanks, merged after everything else
    bytes: list[int]        # pieces of single bytes, or none
    unknown: int

    @staticmethod
    def load(path: str) -> PieceModel:
        """Read a model file.  Models that change the text first, or with blanks inside words, are refused."""
        from sentencepiece import SentencePieceProcessor
        sp = SentencePieceProcessor(model_file=path)
        sample = " Ä ﬁ  ² "
        if sp.normalize(sample) != BLANK + sample.replace(" ", BLANK):
            raise ValueError("only models that keep the text as it is and put a blank before it are supported")
        size = sp.get_piece_size()
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i) for i in range(size)]
        pieces = ["" if special[i] else sp.id_to_piece(i) for i in range(size)]
        blanks = {p: i for i, p in enumerate(pieces) if len(p) > 1 and not p.strip(BLANK)}
        words = {p: i for i, p in enumerate(pieces) if p and p not in blanks}
        if any(BLANK in p[1:] for p in words):
            raise ValueError("pieces with a blank behind a letter are not supported")
        order = {i: r for r, i in enumerate(sorted(words.values(), key=lambda i: (-sp.get_score(i), i)))}
        if blanks and max(sp.get_score(i) for i in blanks.values()) >= min(
                (sp.get_score(words[p]) for p in words if len(p) > 1), default=0):
            raise ValueError("runs of blanks must merge last")
        for char in sorted({c for p in words for c in p} - words.keys()):
            words[char] = len(pieces)
            pieces.append(char)
        n = len(pieces)
        rank, due = np.full(n, -1, np.int64), np.full(n, -1, np.int64)
        left, right, usable = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, bool)
        pairs: dict[int, int] = {}
        for p in sorted(words, key=len):
            i = words[p]
            if len(p) == 1:
                usable[i] = True
                continue
            rank[i] = order[i]
            for k in range(1, len(p)):
                if p[:k] in words and p[k:] in words:
                    pairs[words[p[:k]] << 32 | words[p[k:]]] = i
            parts = [words[c] for c in p]
            while len(parts) > 1:
                options = [(order[m], k, m) for k in range(len(parts) - 1)
                           if (m := words.get(pieces[parts[k]] + pieces[parts[k + 1]])) is not None]
                if not options:
                    break
                _, k, m = min(options)
                if m == i:
                    left[i], right[i], usable[i] = parts[k], parts[k + 1], True
                    due[i] = max(rank[i], due[parts[k]], due[parts[k + 1]])
                parts[k:k + 2] = [m]
        keys = np.array(sorted(pairs), np.int64)
        byte = {sp.id_to_piece(i): i for i in range(size) if sp.is_byte(i)}
        return PieceModel(pieces, size, rank, left, right, due, usable, keys, np.array([pairs[int(k)] for k in keys], np.int64),
                          blanks, [byte[f"<0x{b:02X}>"] for b in range(256)] if byte else [], sp.unk_id())

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the joined text of two nodes gives these two nodes.

        Merges are undone from the last one on.  At every stage the nodes that touch must not
        merge earlier than the merge that parted them.
        """
        good, todo = np.ones(len(a), bool), np.arange(len(a))
        until, tie = np.full(len(a), NEVER), np.zeros(len(a), bool)
        while len(todo) and len(self.pairs):
            key = a << 32 | b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            when = np.where(self.pairs[at] == key, self.rank[self.merged[at]], NEVER)
            bad = (when < until) | (tie & (when == until))
            good[todo[bad]] = False
            on = ~bad & ((self.due[a] >= 0) | (self.due[b] >= 0))
            todo, a, b = todo[on], a[on], b[on]
            first = self.due[a] > self.due[b]
            until, tie = np.where(first, self.due[a], self.due[b]), ~first
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return good


class Encoder:
    """Encodes batches of texts; keeps what it learns about pairs of pieces."""

    def __init__(self, model: PieceModel) -> None:
        self.model = m = model
        chars = sorted({c for p in m.pieces for c in p})
        self.code, self.char_node = np.zeros(0x110000, np.int64), np.full(0x110000, -1, np.int64)
        self.code[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        self.base = len(chars) + 1
        if self.base ** PACK >= 1 << 63:
            raise ValueError("the model has too many different characters")
        for i, p in enumerate(m.pieces):
            if len(p) == 1:
                self.char_node[ord(p)] = i
        self.search = [i for i in np.flatnonzero(m.usable).tolist() if len(m.pieces[i]) > 1]
        self.lengths = np.array([len(m.pieces[i]) for i in self.search], np.int64)
        self.levels = max(1, -(-int(self.lengths.max(initial=1)) // PACK))
        codes = np.zeros((len(self.search), self.levels * PACK), np.int64)
        for row, i in enumerate(self.search):
            codes[row, : len(m.pieces[i])] = self.code[[ord(c) for c in m.pieces[i]]]
        weights = self.base ** np.arange(PACK - 1, -1, -1, dtype=np.int64)
        self.low = codes.reshape(len(codes), self.levels, PACK) @ weights
        codes[codes == 0] = self.base - 1
        self.high = codes.reshape(len(codes), self.levels, PACK) @ weights
        self.nodes = np.array(self.search, np.int64)
        self.memo_key, self.memo_good = np.full(MEMO, -1, np.int64), np.zeros(MEMO, bool)
        self.runs: dict[int, list[int]] = {}

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and node of every place where a piece of two or more characters stands."""
        n = len(text)
        codes = np.concatenate((self.code[text], np.zeros(self.levels * PACK, np.int64)))
        key = np.zeros(n + (self.levels - 1) * PACK, np.int64)
        for k in range(PACK):
            key = key * self.base + codes[k: k + len(key)]
        heads, head = np.unique(key, return_inverse=True)  # ranks of all runs of PACK characters
        ranks, keys, values = head[:n], [key[:n]], [heads]
        for level in range(1, self.levels):
            keys.append(ranks << 32 | head[level * PACK: level * PACK + n])
            value, ranks = np.unique(keys[-1], return_inverse=True)
            values.append(value)
        suffixes = np.argsort(ranks, kind="stable")
        starts, nodes = [], []
        prefix, alive = np.zeros(len(self.nodes), np.int64), np.ones(len(self.nodes), bool)
        for level in range(self.levels):
            ordered = keys[level][suffixes]
            last = alive & (self.lengths <= (level + 1) * PACK)
            low, high = self.low[:, level], self.high[:, level]
            if level:
                low = prefix << 32 | np.searchsorted(heads, low)
                high = prefix << 32 | (np.searchsorted(heads, high, "right"))
            begin = np.searchsorted(ordered, low[last])
            count = np.searchsorted(ordered, high[last], "left" if level else "right") - begin
            total = int(count.sum())
            place = np.arange(total) + np.repeat(begin - np.cumsum(count) + count, count)
            starts.append(suffixes[place])
            nodes.append(np.repeat(np.flatnonzero(last), count))
            # Longer pieces go on from the rank of their first characters, if the text has those.
            exact = low if level == 0 else prefix << 32 | np.searchsorted(heads, self.low[:, level])
            at = np.minimum(np.searchsorted(values[level], exact), len(values[level]) - 1)
            alive = alive & ~last & (values[level][at] == exact)
            if level:
                part = np.minimum(np.searchsorted(heads, self.low[:, level]), len(heads) - 1)
                alive &= heads[part] == self.low[:, level]
            prefix = at
        return np.concatenate(starts), np.concatenate(nodes)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << 32 | b
        slot = ((key * np.int64(0x9E3779B97F4A7C1)) >> 24) & (MEMO - 1)
        good, miss = self.memo_good[slot], np.flatnonzero(self.memo_key[slot] != key)
        if len(miss):
            fresh = self.model.apart(a[miss], b[miss])
            good[miss] = fresh
            # One writer per slot, so that key and answer stay together.
            slots, one = np.unique(slot[miss], return_index=True)
            self.memo_key[slots], self.memo_good[slots] = key[miss[one]], fresh[one]
        return good

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that follow a blank, one behind the other, and how many each has."""
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        text = np.frombuffer((BLANK + BLANK.join(words)).encode("utf-32-le", "surrogatepass"), np.uint32)
        begin = np.cumsum(sizes) - sizes
        origin = np.repeat(begin, sizes)
        start, row = self.occurrences(text)
        end = start + self.lengths[row]
        inside = end <= (begin + sizes)[np.searchsorted(begin, start, "right") - 1]
        every = np.arange(len(text))
        start, end = np.concatenate((every, start[inside])), np.concatenate((every + 1, end[inside]))
        node = np.concatenate((self.char_node[text], self.nodes[row[inside]]))

        wave = end - origin[start]
        order = np.argsort(wave.astype(np.uint16) if wave.max() < 1 << 16 else wave, kind="stable")
        start, end, node, first = start[order], end[order], node[order], origin[start[order]] == start[order]
        steps = np.searchsorted(wave[order], np.arange(1, int(wave.max()) + 2))
        last, came = np.full(len(text) + 1, -1, np.int64), np.zeros(len(text) + 1, np.int64)
        for a, b in zip(steps[:-1], steps[1:]):
            s, e, p = start[a:b], end[a:b], node[a:b]
            before = last[s]
            good = first[a:b] | (before < 0) | (p < 0)  # characters unknown to the model never merge
            check = np.flatnonzero(~good)
            good[check] = self.apart(before[check], p[check])
            last[e[good]], came[e[good]] = p[good], s[good]

        ends, at = np.zeros(len(text) + 1, bool), begin + sizes
        while len(at):
            ends[at] = True
            at = came[at]
            at = at[at != origin[np.minimum(at, len(text) - 1)]]
        at = np.flatnonzero(ends)
        ids, word = last[at], np.searchsorted(begin, at - 1, "right") - 1
        odd = np.flatnonzero((ids < 0) | (ids >= self.model.size))
        if len(odd):
            spelt = {c: self.spell(chr(c)) for c in set(text[at[odd] - 1].tolist())}
            parts = [spelt[c] for c in text[at[odd] - 1].tolist()]
            times = np.ones(len(ids), np.int64)
            times[odd] = [len(p) for p in parts]
            ids, word, fill = np.repeat(ids, times), np.repeat(word, times), np.repeat(np.isin(np.arange(len(ids)), odd), times)
            ids[fill] = [i for p in parts for i in p]
        return ids.astype(np.int32), np.bincount(word, minlength=len(words))

    def spell(self, char: str) -> list[int]:
        return [self.model.bytes[b] for b in char.encode("utf-8", "surrogatepass")] if self.model.bytes else [self.model.unknown]

    def blank_run(self, n: int) -> list[int]:
        """Ids of ``n`` blanks that no word has taken: the first two neighbours that can merge do, again and again."""
        if n not in self.runs:
            done, rest = [], []
            single, table = int(self.char_node[ord(BLANK)]), {len(p): i for p, i in self.model.blanks.items()}
            rest = [1] * min(n, 64)
            left = n - len(rest)
            while rest:
                at = next((k for k in range(len(rest) - 1) if rest[k] + rest[k + 1] in table), None)
                if at is not None:
                    rest[at:at + 2] = [rest[at] + rest[at + 1]]
                elif left:
                    done.append(rest.pop(0))
                    more = min(left, 64)
                    rest, left = rest + [1] * more, left - more
                else:
                    done, rest = done + rest, []
            self.runs[n] = [single if k == 1 else table[k] for k in done]
        return self.runs[n]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text."""
        number: dict[str, int] = {}
        lines = [t.replace(BLANK, " ").split(" ") if t else [] for t in texts]
        places = [np.array([number.setdefault(w, len(number)) for w in line], np.int64) for line in lines]
        words, parts, counts, first, size = list(number), [], [], 0, 0
        for k, word in enumerate(words):
            size += len(word) + 1
            if size >= CHARS or k == len(words) - 1:
                ids, n = self.encode_words(words[first:k + 1])
                parts.append(ids)
                counts.append(n)
                first, size = k + 1, 0
        if not words:
            return [np.empty(0, np.int32) for _ in texts]
        flat, count = np.concatenate(parts), np.concatenate(counts)
        begin, empty, found = np.cumsum(count) - count, number.get("", -1), []
        for place in places:
            if empty >= 0 and (place == empty).any():
                found.append(self._with_runs(place, flat, begin, count, empty))
                continue
            n = count[place]
            found.append(flat[np.arange(int(n.sum())) + np.repeat(begin[place] - np.cumsum(n) + n, n)])
        return found

    def _with_runs(self, place: np.ndarray, flat: np.ndarray, begin: np.ndarray, count: np.ndarray, empty: int) -> np.ndarray:
        """A text with several blanks in a row: a word takes the last one if its first piece does."""
        found, run, single = [], 0, int(self.char_node[ord(BLANK)])
        for w in place.tolist():
            if w == empty:
                run += 1
                continue
            ids = flat[begin[w]: begin[w] + count[w]]
            if run:
                free = int(ids[0] == single)
                found.append(np.array(self.blank_run(run + free), np.int32))
                ids, run = ids[free:], 0
            found.append(ids)
        if run:
            found.append(np.array(self.blank_run(run), np.int32))
        return np.concatenate(found)


class Decoder:
    """Turns ids back into text."""

    def __init__(self, model: PieceModel) -> None:
        texts = [p.replace(BLANK, " ").encode("utf-8", "surrogatepass") for p in model.pieces[: model.size]]
        for value, i in enumerate(model.bytes):
            texts[i] = bytes([value])
        if not model.bytes:
            texts[model.unknown] = " ⁇ ".encode()
        self.count = np.array([len(t) for t in texts], np.int64)
        self.begin, self.flat = np.cumsum(self.count) - self.count, np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        n = self.count[ids]
        place = np.arange(int(n.sum())) + np.repeat(self.begin[ids] - np.cumsum(n) + n, n)
        text = self.flat[place].tobytes()
        return text[text[:1] == b" ":].decode("utf-8", "replace")


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Rows that are encoded together: a few long texts or many short ones."""
    behind = np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy())
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(behind, (behind[at - 1] if at else 0) + TEXTS, "right")))
        yield at, min(end, len(texts)) - at
        at = end


def _model(path: str | None) -> PieceModel:
    return PieceModel.load(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _mapped(df: DataFrame, added: dict[str, T.DataType], convert) -> DataFrame:
    """``df`` with the columns that ``convert`` makes of each batch; columns of those names are replaced."""
    ship_package(df.sparkSession)
    columns = [c for c in df.columns if c not in added]
    schema = df.select(*columns).schema
    for name, kind in added.items():
        schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = convert()
        for batch in batches:
            for part, new in step(batch):
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), *new], schema.names)
    return df.mapInArrow(tidy(run), schema)


def _decoded(decoder: Decoder, ids: pa.ListArray) -> pa.Array:
    flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    return pa.array([decoder.decode(flat[a:b]) if ok else None
                     for a, b, ok in zip(ends[:-1], ends[1:], ids.is_valid().to_pylist())], pa.string())


def encode_pieces(docs: DataFrame, text_col: str = "text", ids_col: str = "piece_ids", model_path: str | None = None,
                  decoded_col: str | None = None) -> DataFrame:
    """Add the piece ids of every text as ``ids_col``, an array of integers.

    They are those that the model's own library gives, for any text: spaces are kept, and
    characters without a piece are spelt in bytes.  A null text has null ids, an empty one
    none.  With ``decoded_col``, the ids are also turned back into text there, as a check that
    needs no second pass.  ``model_path`` defaults to the 32k model in the folder that
    ``TOKENIZER_DIR`` names; only the session's driver reads it.  Columns named as the new
    ones are replaced, all others are kept.
    """
    model = docs.sparkSession.sparkContext.broadcast(_model(model_path))

    def convert():
        encoder, decoder = Encoder(model.value), Decoder(model.value) if decoded_col else None

        def step(batch: pa.RecordBatch):
            for at, n in _slices(batch.column(text_col)):
                part = batch.slice(at, n)
                texts = part.column(text_col)
                found = encoder.encode([t.as_py() or "" for t in texts])
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found), pa.int32()), mask=texts.is_null())
                yield part, [ids, _decoded(decoder, ids)] if decoder else [ids]
        return step
    added = {ids_col: T.ArrayType(T.IntegerType())} | ({decoded_col: T.StringType()} if decoded_col else {})
    return _mapped(docs, added, convert)


def decode_pieces(encoded: DataFrame, ids_col: str = "piece_ids", text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """Set ``text_col`` to the text of the piece ids; null ids give null, all other columns are kept.

    A character that the model writes for a space comes back as a space.
    """
    model = encoded.sparkSession.sparkContext.broadcast(_model(model_path))

    def convert():
        decoder = Decoder(model.value)
        return lambda batch: [(batch, [_decoded(decoder, batch.column(ids_col))])]
    return _mapped(encoded, {text_col: T.StringType()}, convert)
