"""Secrets in text, judged by who else publishes them.

Patterns alone can't tell a leaked key from the example key of a manual. The
scan therefore hashes every candidate value and counts over the whole corpus
in how many repositories and by how many owners it appears. A value that
several owners publish is a copied example; one that stays with its owner
looks live. Counts are aggregated before they are joined back, so an example
that a third of all documents quote is one row of the join's small side.

Kinds of candidate, in the order used for ties:

* ``assign``: a value given to a name such as ``password`` or ``api_key``;
* ``access``: a cloud access key id;
* ``hex``: a long run of lower-case hexadecimal digits;
* ``opaque``: any other long token that mixes upper case, lower case and
  digits. It is reported only when it looks live, and outside other findings.

Null texts count as empty and have no findings. A null owner or repository
counts as one unknown owner or repository. Rows repeated in full share their
findings. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from playerlens.llm.common import stored

KINDS = ("assign", "access", "hex", "opaque")
OPAQUE = KINDS.index("opaque")

# A value published by at least this many owners is a copied example.
SHARED_OWNERS = 3

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
BROADCAST_SECRETS = 500_000
# Texts that a task holds as Python strings at a time.
ROWS_AT_ONCE = 500
_MIXED = (re.compile("[a-z]"), re.compile("[A-Z]"), re.compile("[0-9]"))

_HIT = T.StructType(
    [
        T.StructField("start", T.IntegerType()),
        T.StructField("kind", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("value_sha256", T.StringType()),
    ]
)
_HITS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value_sha256", pa.string())]))


def candidates(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, hash of the value) of each candidate; offsets in code points."""
    if not text:
        return []
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    taken = sorted((s, e) for s, _, e, _ in found)
    starts, reach = [s for s, _ in taken], [0, *accumulate((e for _, e in taken), max)]
    for m in _OPAQUE.finditer(text):
        # Nothing found that starts before its end reaches into it.
        if reach[bisect_left(starts, m.end())] <= m.start() and all(p.search(m[0]) for p in _MIXED):
            found.append((m.start(), OPAQUE, m.end(), m[0]))
    return [(s, k, e, hashlib.sha256(v.encode()).hexdigest()) for s, k, e, v in sorted(found)]


@F.arrow_udf(T.ArrayType(_HIT))
def _scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        parts = (texts.slice(at, ROWS_AT_ONCE).to_pylist() for at in range(0, len(texts), ROWS_AT_ONCE))
        found = [pa.array([[dict(zip(_HIT.names, hit)) for hit in candidates(t)] for t in part], _HITS) for part in parts]
        yield pa.concat_arrays(found) if found else pa.array([], _HITS)


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def secret_findings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repo_col: str = "source",
    owner_col: str = "source",
    shared_owners: int = SHARED_OWNERS,
) -> DataFrame:
    """Per row: its id, ``row_key`` and ``findings``, ordered by start, then kind.

    A finding holds start, kind (an index of ``KINDS``), end (exclusive), the
    value's SHA-256, ``n_owners``, ``n_repos`` and ``live``."""
    unknown = F.lit("")
    scanned = stored(
        docs.select(
            F.col(id_col).alias("id"),
            _row_key(id_col, text_col).alias("row_key"),
            F.coalesce(F.col(repo_col).cast("string"), unknown).alias("repo"),
            F.coalesce(F.col(owner_col).cast("string"), unknown).alias("owner"),
            _scan(text_col).alias("hits"),
        ),
        "candidates",
    )
    hits = scanned.select("row_key", "repo", "owner", F.explode("hits").alias("hit"))
    spread = (
        hits.groupBy(F.col("hit.value_sha256").alias("value"), "owner", "repo")
        .agg(F.lit(1).alias("one"))
        .groupBy("value")
        .agg(F.count_distinct("owner").alias("n_owners"), F.count("one").alias("n_repos"))
        .withColumn("live", F.col("n_owners") < shared_owners)
    )
    judged = (
        hits.join(spread, F.col("hit.value_sha256") == F.col("value"))
        .where((F.col("hit.kind") != OPAQUE) | F.col("live"))
        .select("row_key", F.struct("hit.*", "n_owners", "n_repos", "live").alias("finding"))
        .groupBy("row_key")
        .agg(F.array_sort(F.collect_set("finding")).alias("found"))
    )
    none = F.array().cast(judged.schema["found"].dataType)
    return scanned.join(judged, "row_key", "left").select(
        F.col("id").alias(id_col), "row_key", F.coalesce("found", none).alias("findings")
    )


def _without(text: str | None, found: list[dict] | None, sign: str) -> str | None:
    if found is None or text is None:
        return text
    parts, end = [], 0
    for s in sorted(found, key=lambda x: (x["start"], -x["end"])):
        if s["start"] >= end:
            parts += [text[end : s["start"]], sign]
        end = max(end, s["end"])
    return "".join([*parts, text[end:]])


@F.arrow_udf(T.StringType())
def _cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for columns in batches:
        done = [pa.array([], pa.string())]
        for at in range(0, len(columns[0]), ROWS_AT_ONCE):
            rows = zip(*[c.slice(at, ROWS_AT_ONCE).to_pylist() for c in columns])
            done.append(pa.array([_without(*row) for row in rows], pa.string()))
        yield pa.concat_arrays(done)


def redact_live_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[secret]", **options) -> DataFrame:
    """``docs`` with every live-looking secret in the text replaced by ``mask``.

    Copied examples stay as they are. All rows and columns are kept."""
    live = (
        secret_findings(docs, id_col, text_col, **options)
        .select("row_key", F.filter("findings", lambda f: f["live"]).alias("secrets"))
        .where(F.size("secrets") > 0)
        .dropDuplicates(["row_key"])
    )
    live = stored(live.select(F.col("row_key").alias("_secret_row"), F.col("secrets").alias("_secret_spans")), "live")
    # Each secret takes about 100 bytes; of more than fit in memory, Spark chooses how to join.
    held = live.agg(F.sum(F.size("_secret_spans"))).first()[0] or 0
    live = F.broadcast(live) if held <= BROADCAST_SECRETS else live
    joined = docs.join(live, _row_key(id_col, text_col) == F.col("_secret_row"), "left")
    redacted = _cut(F.col(text_col), F.col("_secret_spans"), F.lit(mask))
    return joined.select(*[redacted.alias(c) if c == text_col else F.col(c) for c in docs.columns])
