"""Pack documents into token sequences of a fixed length by local search.

Pieces are first put where they fit as they come. Exchanges between partly filled sequences then
fill some and empty others."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.common import kept_table
from lakestrata.llm.tokens import SharedTokenizer

#: Pieces that one task packs together. Each group may leave one sequence partly empty.
GROUP_PIECES = 50_000


def token_pieces(docs: DataFrame, tokenizer: SharedTokenizer, end_id: int, room: int,
                 with_ids: bool = False) -> DataFrame:
    """Cut every document (doc_id, text) into pieces of at most ``room`` ids.

    A document's ids end with ``end_id``, so null and empty texts give one piece of length 1.
    Returns doc_id, piece, start, length, ids_crc32 and, if asked for, ids.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kinds = [docs.schema["doc_id"].dataType.simpleString(), "int", "long", "long", "long"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, doc, ids = [], [], []
            for i, found in enumerate(tokenizer.encode((x.as_py() for x in batch.column(1)), end_id)):
                for k, at in enumerate(range(0, len(found), room)):
                    piece = found[at:at + room]
                    doc.append(i)
                    rows.append((k, at, len(piece), zlib.crc32(piece)))
                    if with_ids:
                        ids.append(piece)
            columns = [batch.column(0).take(pa.array(doc, pa.int64()))]
            columns += [pa.array(c, pa.int32() if j == 0 else pa.int64()) for j, c in enumerate(zip(*rows))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.list_(pa.int64()))] * with_ids,
                                                 names + ["ids"] * with_ids)

    schema = ", ".join(f"{n} {k}" for n, k in zip(names, kinds)) + ", ids array<long>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class Packing:
    """Sequences of at most ``room`` tokens, and indexes of what would fit where.

    Each piece of a partly filled sequence is listed by its reach: the length of the longest piece
    that could take its place. So are pairs of pieces next to each other in length. Entries of a
    sequence that has changed since are dropped when they are met.
    """

    def __init__(self, lengths: list[int], room: int):
        self.lengths, self.room = lengths, room
        self.members: list[list[int]] = []
        self.space: list[int] = []
        self.version: list[int] = []
        self.by_space: list[list[tuple[int, int]]] = [[] for _ in range(room + 1)]
        self.by_reach: list[list[tuple[int, int, tuple[int, ...]]]] = [[] for _ in range(room + 1)]
        self.spaces = 0  # bit n: there is an entry for n

    def fill(self, k: int, members: list[int]) -> None:
        """Give sequence ``k`` these pieces, and list them."""
        if k == len(self.members):
            self.members.append([])
            self.space.append(0)
            self.version.append(0)
        members = sorted(members, key=self.lengths.__getitem__)
        sizes = [self.lengths[i] for i in members]
        space = self.room - sum(sizes)
        self.members[k], self.space[k] = members, space
        self.version[k] += 1
        if members and space:
            self.by_space[space].append((k, self.version[k]))
            self.spaces |= 1 << space

    def offer(self, k: int) -> None:
        """List what the pieces of sequence ``k`` could be exchanged for."""
        members, space, version = self.members[k], self.space[k], self.version[k]
        for n in (1, 2):
            for at in range(len(members) - n + 1) if space else ():
                given = tuple(members[at:at + n])
                self.by_reach[space + sum(self.lengths[i] for i in given)].append((k, version, given))

    def with_space(self, least: int, but: int = -1) -> int | None:
        """The fullest sequence other than ``but`` with room for ``least`` tokens."""
        open_spaces, aside, found = self.spaces >> least << least, [], None
        while open_spaces and found is None:
            space = (open_spaces & -open_spaces).bit_length() - 1
            entries = self.by_space[space]
            while entries and found is None:
                k, version = entries[-1]
                if version != self.version[k]:
                    entries.pop()
                elif k == but:
                    aside.append(entries.pop())
                else:
                    found = k
            if not entries:
                self.spaces &= ~(1 << space)
                open_spaces &= ~(1 << space)
        for k, version in aside:
            self.by_space[self.space[k]].append((k, version))
            self.spaces |= 1 << self.space[k]
        return found

    def exchange(self, x: int, source: int) -> tuple[int, tuple[int, ...]] | None:
        """A sequence that piece ``x`` fills to the last token in exchange for one or two smaller
        pieces, and these."""
        entries, aside, found = self.by_reach[self.lengths[x]], [], None
        while entries and found is None:
            k, version, pieces = entries.pop()
            if version == self.version[k]:
                if k == source:
                    aside.append((k, version, pieces))
                else:
                    found = k, pieces
        entries += aside
        return found

    def step(self, source: int) -> bool:
        """Let sequence ``source`` give one of its pieces, the longest that another can take."""
        for x in reversed(self.members[source]):
            target, back = self.with_space(self.lengths[x], source), ()
            if target is None or self.space[target] > self.space[source]:
                target, back = self.exchange(x, source) or (None, ())
            if target is not None:
                self.fill(source, [i for i in self.members[source] if i != x] + list(back))
                self.fill(target, [i for i in self.members[target] if i not in back] + [x])
                self.offer(target)
                return True
        return False


def in_order(lengths: list[int], room: int) -> list[list[int]]:
    """Put pieces as they come, each into the fullest sequence that still has room."""
    by_space: list[list[list[int]]] = [[] for _ in range(room + 1)]
    open_spaces, out = 0, []  # bit s: a sequence with s places left exists
    for i, size in enumerate(lengths):
        fits = open_spaces >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            sequence = by_space[space].pop()
            if not by_space[space]:
                open_spaces ^= 1 << space
        else:
            space, sequence = room, []
            out.append(sequence)
        sequence.append(i)
        by_space[space - size].append(sequence)
        open_spaces |= 1 << space - size
    return out


def improve(sequences: list[list[int]], lengths: list[int], room: int) -> list[list[int]]:
    """Empty sequences by moves and one-for-one or two-for-one exchanges.

    The emptiest sequences give first. A move goes to a sequence at least as full, and an exchange
    fills one to the last token, so every step raises the sum of squared fills. The search ends when
    no sequence has a step left, or when no packing could need fewer sequences.
    """
    packing, least = Packing(lengths, room), -(-sum(lengths) // room)
    for k, members in enumerate(sequences):
        packing.fill(k, members)
        packing.offer(k)
    count, steps = len(sequences), 1
    while steps and count > least:
        steps = 0
        for source in sorted(range(len(sequences)), key=lambda k: -packing.space[k]):
            before = steps
            while packing.members[source] and packing.space[source] and count > least and packing.step(source):
                steps += 1
            if steps > before:
                packing.offer(source)
                count -= not packing.members[source]
    return [members for members in packing.members if members]


def pack(pieces: DataFrame, room: int) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of at most ``room``.

    Pieces are dealt evenly to groups of about ``GROUP_PIECES``; every task packs one group,
    knowing only lengths. Other columns, repeated rows and nulls pass through unchanged.
    """
    pieces = kept_table(pieces)
    groups = -(-max(1, pieces.count()) // GROUP_PIECES)
    dealt = kept_table(pieces.withColumn("_row", F.monotonically_increasing_id())
                       .withColumn("_group", F.pmod("_row", F.lit(groups))))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row", ignore_index=True)
        lengths = group["length"].tolist()
        sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        for k, members in enumerate(improve(in_order(lengths, room), lengths, room)):
            at = 0
            for i in members:
                sequence[i], offset[i] = k * groups + group["_group"][0], at
                at += lengths[i]
        return pd.DataFrame({"_row": group["_row"], "sequence_id": sequence, "offset": offset})

    placed = (dealt.select("_row", "_group", "length").groupBy("_group")
              .applyInPandas(place, "_row long, sequence_id long, offset long"))
    return dealt.join(placed, "_row").drop("_row", "_group")


def sequences(packed: DataFrame) -> DataFrame:
    """The token sequences themselves, from packed pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
