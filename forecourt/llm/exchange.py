"""Find hashes that several parts of a table share, without moving the rows.

Each part sends every distinct 64-bit hash it holds once, sorted and cut by binary
search at boundaries that all parts share; the slices of one range meet in one group,
which answers with two bits per hash: whether another part holds it too, and whether
an earlier part does. A value that a third of all rows hold therefore costs one entry
per part. The number of ranges grows with the number of parts, so groups stay small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The kind of a row that a part sends to itself.
NOTE = -1
SENT = "_part int, _kind int, _range int, _keys binary"
ANSWER = "_part int, _kind int, _range int, _shared binary, _later binary"
WORK_COLUMNS = ("_part", "_at", "_cut")
U = np.uint64


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with columns renamed that ``in_parts`` needs for itself; ``put_back`` gives them their names again."""
    return docs.withColumnsRenamed({c: f"_own{c}" for c in WORK_COLUMNS if c in docs.columns})


def put_back(docs: DataFrame) -> DataFrame:
    return docs.withColumnsRenamed({f"_own{c}": c for c in WORK_COLUMNS})


def in_parts(docs: DataFrame, part_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """``docs`` with ``_part``, about ``part_bytes`` of text each, and how many ranges to cut hashes into.

    Parts follow the order of the ids, so an earlier part holds smaller ids. Rows without an id come last.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = total // part_bytes + 1
    cuts = sorted(set(docs.approxQuantile(id_col, [i / n for i in range(1, n)], 0.1 / n))) if n > 1 else []
    ranges = 256
    while ranges < n:
        ranges *= 2
    at = F.col(id_col).cast("double")
    if not cuts:
        return docs.withColumn("_part", F.when(at.isNull(), 1).otherwise(0)), ranges
    split = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="_at", outputCol="_cut", handleInvalid="keep")
    cut = split.transform(docs.withColumn("_at", at))
    return cut.withColumn("_part", F.col("_cut").cast("int")).drop("_at", "_cut"), ranges


def slices(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range of hash values begins in sorted ``keys`` (one more entry than ranges)."""
    width = 64 - (ranges.bit_length() - 1)
    cuts = np.arange(1, ranges, dtype=np.uint64) << U(width)
    return np.concatenate([[0], np.searchsorted(keys, cuts), [len(keys)]])


def send(part: int, by_kind: dict[int, np.ndarray], ranges: int) -> pa.Table:
    """Rows that carry a part's sorted distinct hashes to their ranges.

    With at least 256 ranges the top byte follows from the range and stays at home.
    """
    rows: dict[str, list] = {"_part": [], "_kind": [], "_range": [], "_keys": []}
    for kind, keys in by_kind.items():
        at = slices(keys, ranges)
        low = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]
        for r in np.flatnonzero(np.diff(at)):
            for name, x in zip(rows, (part, kind, int(r), low[at[r]:at[r + 1]].tobytes())):
                rows[name].append(x)
    return pa.table(rows, schema=pa.schema([("_part", pa.int32()), ("_kind", pa.int32()), ("_range", pa.int32()),
                                            ("_keys", pa.binary())]))


def with_note(sent: pa.Table, part: int, note: bytes) -> pa.Table:
    """``sent`` with bytes that come back to the part among its answers, so that a later pass needn't find them again."""
    return pa.concat_tables([sent, pa.table({"_part": [part], "_kind": [NOTE], "_range": [part], "_keys": [note]},
                                            schema=sent.schema)])


def noted(answers: pa.Table) -> bytes:
    """The part's own note."""
    return next(s.as_py() for k, s in zip(answers["_kind"].to_pylist(), answers["_shared"]) if k == NOTE)


def _meet(key, table):
    if key[0].as_py() == NOTE:
        return table.rename_columns({"_keys": "_shared"}).append_column("_later", pa.array([b""] * len(table), pa.binary()))
    table = table.sort_by("_part")
    found = []
    for cell in table["_keys"]:
        b = np.frombuffer(cell.as_py(), dtype=np.uint8).reshape(-1, 7)
        wide = np.zeros((len(b), 8), dtype=np.uint8)
        wide[:, :7] = b
        found.append(wide.reshape(-1).view("<u8"))
    # Each part's keys are distinct and parts come in order, so an equal neighbour belongs to an earlier part.
    every = np.concatenate(found)
    order = np.argsort(every, kind="stable")
    same = every[order[1:]] == every[order[:-1]]
    earlier, shared = np.zeros(len(every), dtype=bool), np.zeros(len(every), dtype=bool)
    earlier[order[1:]] = shared[order[1:]] = same
    shared[order[:-1]] |= same
    cuts = np.cumsum([len(keys) for keys in found])[:-1]
    both, later = ([np.packbits(x).tobytes() for x in np.split(mask, cuts)] for mask in (shared, earlier))
    return pa.table({"_part": table["_part"], "_kind": table["_kind"], "_range": table["_range"],
                     "_shared": pa.array(both, pa.binary()), "_later": pa.array(later, pa.binary())})


def meet(sent: DataFrame) -> DataFrame:
    """Answer every slice that ``send`` made."""
    return sent.groupBy("_kind", "_range").applyInArrow(_meet, ANSWER)


def answered(keys: np.ndarray, kind: int, answers: pa.Table, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """For a part's sorted distinct ``keys``: which are in other parts too, and which in an earlier part."""
    shared, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    at = slices(keys, ranges)
    for k, r, s, e in zip(*(answers[c].to_pylist() for c in ("_kind", "_range", "_shared", "_later"))):
        if k == kind:
            n = int(at[r + 1] - at[r])
            shared[at[r]:at[r + 1]] = np.unpackbits(np.frombuffer(s, np.uint8), count=n)
            later[at[r]:at[r + 1]] = np.unpackbits(np.frombuffer(e, np.uint8), count=n)
    return shared, later
