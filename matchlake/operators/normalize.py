"""Nested records to relational staging tables.

Nothing here knows about football: the functions take any nested DataFrame, or
any record variants, plus the name of the parent key. A parent table gets one
column per non-list leaf, named by its path joined with '_'; each list becomes
a child table with one row per element, the element's fields and then the
parent key. Exactly ``''`` becomes NULL everywhere; other text is kept as is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake import schema
from matchlake.functions.columns import blank_to_null, blank_to_null_deep
from matchlake.sources import responses as resp


@dataclass(frozen=True)
class Leaf:
    """A path of a nested schema: ``keys``, its Spark type and whether it is a list."""

    keys: tuple[str, ...]
    dtype: T.DataType
    is_list: bool

    @property
    def dotted(self) -> str:
        return ".".join(self.keys)

    @property
    def column(self) -> str:
        return "_".join(self.keys)


def leaf_paths(st: T.StructType) -> list[Leaf]:
    """Every leaf of ``st``: structs are entered, arrays are leaves."""
    out: list[Leaf] = []

    def walk(s: T.StructType, prefix: tuple[str, ...]) -> None:
        for f in s.fields:
            keys = (*prefix, f.name)
            if isinstance(f.dataType, T.StructType):
                walk(f.dataType, keys)
            else:
                out.append(Leaf(keys, f.dataType, isinstance(f.dataType, T.ArrayType)))

    walk(st, ())
    return out


def _col(keys: tuple[str, ...]):
    c = F.col(keys[0])
    for k in keys[1:]:
        c = c[k]
    return c


def _size(c):
    """Element count of a list; 0 for NULL whatever the legacy size setting."""
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def _check_unique(names: list[str], what: str) -> None:
    seen: set[str] = set()
    for n in names:
        if n in seen:
            raise ValueError(f"two {what} paths map to the column name {n!r}")
        seen.add(n)


def flatten_parent(df: DataFrame) -> DataFrame:
    """Parent table of a nested frame: its non-list leaves, blanks as NULL."""
    leaves = [lf for lf in leaf_paths(df.schema) if not lf.is_list]
    _check_unique([lf.column for lf in leaves], "leaf")
    cols = []
    for lf in leaves:
        c = _col(lf.keys)
        if isinstance(lf.dtype, T.StringType):
            c = blank_to_null(c)
        cols.append(c.alias(lf.column))
    return df.select(*cols)


def child_frame(df: DataFrame, leaf: Leaf, key: str = "match_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """Child table of one list path: element fields, then the parent key.

    ``carry`` names parent columns kept after the key (such as a batch id
    that an incremental load orders by).
    """
    elem = leaf.dtype.elementType
    parent_key = blank_to_null(F.col(key)).alias(key)
    if isinstance(elem, T.StructType):
        if key in elem.fieldNames():
            raise ValueError(f"elements of {leaf.dotted} have their own {key!r}")
        exploded = df.select(F.explode(_col(leaf.keys)).alias("_e"), parent_key, *carry)
        fields = [
            blank_to_null_deep(F.col("_e")[f.name], f.dataType).alias(f.name) for f in elem.fields
        ]
        return exploded.select(*fields, key, *carry)
    return df.select(
        blank_to_null_deep(F.explode(_col(leaf.keys)), elem).alias("value"), parent_key, *carry
    )


def explode_children(df: DataFrame, key: str = "match_id", carry: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """One child table per list path of ``df``, named by the path joined with '_'."""
    lists = [lf for lf in leaf_paths(df.schema) if lf.is_list]
    _check_unique([lf.column for lf in lists], "list")
    return {lf.column: child_frame(df, lf, key, carry) for lf in lists}


def normalize(df: DataFrame, key: str = "match_id", root: str = "matches",
              carry: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Parent table under ``root`` and one child table per list."""
    tables = {root: flatten_parent(df)}
    children = explode_children(df, key, carry)
    if root in children:
        raise ValueError(f"a list path is named like the parent table {root!r}")
    tables.update(children)
    return tables


def list_sizes(df: DataFrame) -> DataFrame:
    """Summed size of every list path of ``df``: ``table_name``, ``row_count``.

    Counts elements without exploding them, in one aggregation.
    """
    lists = [lf for lf in leaf_paths(df.schema) if lf.is_list]
    aggs = [
        F.coalesce(F.sum(_size(_col(lf.keys)).cast("long")), F.lit(0)).alias(lf.column)
        for lf in lists
    ]
    wide = df.agg(*aggs)
    stack = F.inline(
        F.array(*[F.struct(F.lit(lf.column).alias("table_name"), F.col(lf.column).alias("row_count")) for lf in lists])
    )
    return wide.select(stack)


# Record variants -----------------------------------------------------------------------------


_SCALARS = ("string", "number", "boolean")
Keys = tuple[str, ...]


@dataclass(frozen=True)
class VariantLayout:
    """Fields of record variants: ``leaves`` of the record, and the leaves of the elements of each list.

    No keys stand for an element that is a scalar itself.
    """

    leaves: list[Keys]
    lists: dict[Keys, list[Keys]]

    @classmethod
    def from_structure(cls, structure: DataFrame, declared: bool = True) -> VariantLayout:
        """Layout from the result of :func:`record_structure`, which is a schema, not data.

        A field is a leaf if any record has a text, number or boolean there. With
        ``declared``, declared fields come first, whether seen or not, and keep
        their declared role: a wrong-kind value there adds no column or table.
        """
        leaves: dict[Keys, None] = {}
        lists: dict[Keys, dict[Keys, None]] = {}
        known = set()
        if declared:
            known = {tuple(p.split(".")) for p in schema.declared_kinds()}
            for leaf in leaf_paths(schema.RECORD):
                if leaf.is_list:
                    lists[leaf.keys] = {(f,): None for f in leaf.dtype.elementType.fieldNames()}
                else:
                    leaves[leaf.keys] = None
        rows = sorted((tuple(r["list"] or ()), tuple(r["keys"]), r["kind"]) for r in structure.collect())
        for list_, keys, kind in rows:
            if not list_ and keys and keys not in known:
                if kind == "array":
                    lists.setdefault(keys, {})
                elif kind in _SCALARS:
                    leaves[keys] = None
        for list_, keys, kind in rows:
            if list_ in lists and kind in _SCALARS:
                lists[list_][keys] = None
        return cls(list(leaves), {list_: list(fields) for list_, fields in lists.items()})


def _columns(value, fields: list[Keys]) -> list:
    """One text column for each field below ``value``; blanks as NULL."""
    names = ["_".join(k) or "value" for k in fields]
    _check_unique(names, "leaf")
    return [blank_to_null(resp.variant_text(value, k)).alias(n) for k, n in zip(fields, names)]


def variant_parent(records: DataFrame, layout: VariantLayout, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parent table of record variants: one text column per leaf path, then ``carry``."""
    return records.select(*_columns(F.col("record"), layout.leaves), *carry)


def variant_child(records: DataFrame, keys: Keys, fields: list[Keys], key: str = "match_id",
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Child table of one list path of record variants: the elements' ``fields``, then the parent key.

    An absent or non-array list gives no rows.
    """
    if key in ["_".join(k) for k in fields]:
        raise ValueError(f"elements of {'.'.join(keys)} have their own {key!r}")
    parent_key = blank_to_null(resp.variant_text(F.col("record"), (key,))).alias(key)
    exploded = records.select(F.explode(resp.variant_list(F.col("record"), keys)).alias("_e"), parent_key, *carry)
    return exploded.select(*_columns(F.col("_e"), fields), key, *carry)


def variant_normalize(records: DataFrame, layout: VariantLayout, key: str = "match_id",
                      root: str = "matches", carry: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Parent table and one child table per list path of record variants."""
    tables = {root: variant_parent(records, layout, carry)}
    names = ["_".join(k) for k in layout.lists]
    _check_unique(names + [root], "list")
    for (keys, fields), name in zip(layout.lists.items(), names):
        tables[name] = variant_child(records, keys, fields, key, carry)
    return tables


# Text limits ---------------------------------------------------------------------------------


def long_values(tables: dict[str, DataFrame], limit: int = 255, key: str = "match_id") -> DataFrame:
    """Staged text values longer than ``limit`` code points.

    One row per value: ``table_name``, ``column_name``, the row's ``key`` and
    ``length``. Each table is read once; its text columns are stacked into
    (column, length) pairs and filtered.
    """
    parts = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_cols:
            continue
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length")) for c in text_cols]
        )
        parts.append(
            df.select(F.col(key).alias(key), F.inline(pairs))
            .where(F.col("length") > limit)
            .select(F.lit(name).alias("table_name"), "column_name", key, F.col("length").cast("int"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce_max_length(tables: dict[str, DataFrame], limit: int, key: str = "match_id") -> dict[str, DataFrame]:
    """Tables whose text values fail the job when longer than ``limit``."""
    out = {}
    for name, df in tables.items():
        cols = []
        for f in df.schema.fields:
            c = F.col(f.name)
            if isinstance(f.dataType, T.StringType):
                c = F.when(F.length(c) > limit, F.raise_error(
                    F.lit(f"value longer than {limit} characters in {name}.{f.name}")
                ).cast("string")).otherwise(c).alias(f.name)
            cols.append(c)
        out[name] = df.select(*cols)
    return out
