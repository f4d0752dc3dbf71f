"""Extract tables without names, tax numbers and real ids, in which all joins still work.

A 64-bit id becomes its encryption under a block cipher of 64-bit blocks
(Speck64/128, with a key of its own for each kind of id). That is a
permutation: equal ids stay equal in every table, different ids stay
different, and no lookup table has to be built, joined or guarded. Account
numbers, which are text, become keyed digests. The keys travel inside the
functions' code, so query plans and logs don't show them.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Which kind of id each column holds; columns of one kind share their pseudonyms.
ID_COLUMNS = {
    "customers": {"customer_id": "customer", "cpf": "tax number"},
    "accounts": {"account_id": "account", "customer_id": "customer"},
    "transfer_ins": {"id": "movement", "account_id": "account"},
    "transfer_outs": {"id": "movement", "account_id": "account"},
    "pix_movements": {"id": "movement", "account_id": "account"},
}
_NAMES = {"customers": ("first_name", "last_name")}
_ROUNDS = 27


def _turned(x: np.ndarray, left: int) -> np.ndarray:
    return x << np.uint32(left) | x >> np.uint32(32 - left)


def _round_keys(key: bytes) -> list[np.uint32]:
    keys = np.frombuffer(key, dtype="<u4").astype(np.uint32)
    own, others = keys[:1], [keys[k : k + 1] for k in (1, 2, 3)]
    found = []
    for k in range(_ROUNDS):
        found.append(own[0])
        others.append((own + _turned(others[k], 24)) ^ np.uint32(k))
        own = _turned(own, 3) ^ others[-1]
    return found


def encrypted(values: np.ndarray, key: bytes) -> np.ndarray:
    """Each 64-bit value's Speck64/128 encryption under a key of 16 bytes."""
    values = values.view(np.uint64)
    x, y = (values >> np.uint64(32)).astype(np.uint32), values.astype(np.uint32)
    for own in _round_keys(key):
        x = (_turned(x, 24) + y) ^ own
        y = _turned(y, 3) ^ x
    return (x.astype(np.uint64) << np.uint64(32) | y).view(np.int64)


def _key(secret: str, kind: str) -> bytes:
    return hmac.digest(secret.encode(), kind.encode(), hashlib.sha256)


def id_pseudonym(secret: str, kind: str) -> Callable[[Column | str], Column]:
    """A function of BIGINT columns that gives every id of this kind its pseudonym; null stays null."""
    key = _key(secret, kind)[:16]

    @F.arrow_udf("long")
    def pseudonym(ids: pa.Array) -> pa.Array:
        return pa.array(encrypted(ids.fill_null(0).to_numpy(), key), mask=ids.is_null().to_numpy(zero_copy_only=False))

    return pseudonym


def text_pseudonym(secret: str, kind: str) -> Callable[[Column | str], Column]:
    """A function of text columns that gives every value of this kind its keyed digest; null stays null."""
    key = _key(secret, kind)

    @F.arrow_udf("string")
    def pseudonym(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else hmac.digest(key, t.encode(), "sha256").hex() for t in texts.to_pylist()], pa.string())

    return pseudonym


def pseudonymised(tables: Mapping[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """The customer, account and movement tables with pseudonyms for ids and without names.

    Columns, types and numbers of rows stay. Rows are ordered by their
    pseudonyms within each partition, so their order tells nothing.
    """
    found = {}
    for name, columns in ID_COLUMNS.items():
        changed = {column: id_pseudonym(secret, kind)(column) for column, kind in columns.items()}
        changed |= {column: F.lit(None).cast("string") for column in _NAMES.get(name, ())}
        if name == "accounts":
            changed["account_number"] = text_pseudonym(secret, "account number")("account_number")
        found[name] = tables[name].withColumns(changed).sortWithinPartitions(next(iter(columns)))
    return found
