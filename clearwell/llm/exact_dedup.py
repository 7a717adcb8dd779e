"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

Documents are first grouped by length. Each pass splits every group on the next chunk of bytes (the
radix digit), and a document is resolved once it is unique or has no bytes left. Texts are compared
byte for byte, so there is no risk of hash collisions.

Full rows are never shuffled. Each pass shuffles only row numbers and locally pre-aggregated digits,
so a group of any size sends its task just one row per local bucket. The first pass resolves nearly
all unique documents from a short prefix. The digit width grows geometrically, so the number of
passes is logarithmic in the length of the longest duplicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clearwell.functions.text import ascii_lower
from clearwell.llm.frames import pack_rows, union_all, unpack_rows
from clearwell.llm.pinned import materialise_rows
from clearwell.scale.scratch import stored

_FIRST_DIGIT_BYTES = 64
_MAX_DIGIT_BYTES = 1 << 28
_DIGIT_GROWTH = 16

# Equal digits are pre-aggregated within buckets of this many consecutive rows.
_NEIGHBOURHOOD_ROWS = 1 << 16


def mark_exact_duplicates(
    docs: DataFrame,
    *,
    fold_case: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` to every row.

    The row with the largest id in each duplicate group is kept. ``fold_case`` ignores case for
    ASCII letters only. Null and empty texts are treated as equal, and long texts are compared in
    full. Null ids rank below all others. Duplicate rows all count towards ``group_size``, and rows
    that tie for the largest id are all marked as kept. Empty input returns no rows. Input columns
    are preserved unless they share a name with an output column.
    """
    doc_id = F.col("row")[id_column]
    keep_id = F.coalesce("keeper.id", doc_id)
    return unpack_rows(
        _group_duplicates(docs, fold_case, id_column, text_column),
        keep_id=keep_id,
        group_size=F.coalesce("group_size", F.lit(1)),
        kept=doc_id.eqNullSafe(keep_id),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    fold_case: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one row per distinct text, as selected by :func:`mark_exact_duplicates`.

    Ties for the largest id are broken deterministically.
    """
    marked = _group_duplicates(docs, fold_case, id_column, text_column)
    return unpack_rows(marked.filter("keeper IS NULL OR keeper.number = number"))


def _group_duplicates(
    docs: DataFrame, fold_case: bool, id_column: str, text_column: str
) -> DataFrame:
    """Return the packed rows, with ``keeper`` and ``group_size`` set on those with duplicates."""
    materialised = materialise_rows(pack_rows(docs))
    row = F.col("row")
    text_bytes = F.coalesce(row[text_column].cast("string"), F.lit("")).cast("binary")
    # Keep the highest-priority row. The hash is only a deterministic tie-breaker for equal ids.
    tie_break = F.xxhash64(row.cast("string")).alias("tie_break")
    priority = F.struct(row[id_column].alias("id"), tie_break, "number")
    pending = materialised.viewed(
        claim=priority, unread=text_bytes, group=F.length(text_bytes)
    )

    resolved, width = [], _FIRST_DIGIT_BYTES
    while True:
        members = stored(_split_groups(pending.rows, width, fold_case))
        resolved.append(
            members.filter("is_last").select("origin", "keeper", "group_size")
        )
        unresolved = members.filter("NOT is_last").select("number", "subgroup")
        if unresolved.isEmpty():
            return materialised.with_findings(
                union_all(resolved).withColumnRenamed("origin", "number")
            )
        pending = materialise_rows(
            pending.with_findings(unresolved)
            .filter("subgroup IS NOT NULL")
            .selectExpr(
                "claim", f"substr(unread, {width + 1}) AS unread", "subgroup AS group"
            )
        )
        width = min(width * _DIGIT_GROWTH, _MAX_DIGIT_BYTES)


def _split_groups(df: DataFrame, width: int, fold_case: bool) -> DataFrame:
    """Assign each row a ``subgroup`` by its group and next ``width`` bytes, dropping singletons."""
    unread = F.col("unread")
    bucket = F.expr(f"number DIV {_NEIGHBOURHOOD_ROWS} AS neighbourhood")
    # Rows are already partitioned by ``home``, so this aggregation needs no shuffle.
    partial_aggs = stored(
        df.groupBy("home", bucket, "group", _radix_digit(unread, width, fold_case)).agg(
            F.min("number").alias("leader"),
            F.max("claim").alias("claim"),
            F.count("*").alias("copies"),
            F.first(F.length(unread) <= width).alias("is_last"),
            F.expr("collect_list(struct(number, claim.number AS origin)) AS members"),
        )
    )
    subgroup_window = Window.partitionBy("group", "digit")
    subgroups = partial_aggs.select(
        "leader",
        "is_last",
        F.expr("array(struct(leader AS number, claim.number AS origin)) AS if_single"),
        F.min("leader").over(subgroup_window).alias("subgroup"),
        F.max("claim").over(subgroup_window).alias("keeper"),
        F.sum("copies").over(subgroup_window).alias("group_size"),
    )
    member_lists = (
        partial_aggs.filter("copies > 1").select("leader", "members").hint("merge")
    )
    candidates = subgroups.filter("group_size > 1").join(member_lists, "leader", "left")
    exploded_members = F.inline(F.coalesce("members", "if_single"))
    return candidates.select(
        exploded_members, "subgroup", "keeper", "group_size", "is_last"
    )


def _radix_digit(unread: Column, width: int, fold_case: bool) -> Column:
    digit = F.substring(unread, 1, width)
    # Latin-1 decodes each byte as one character, even if the chunk splits a UTF-8 sequence.
    return (ascii_lower(F.decode(digit, "ISO-8859-1")) if fold_case else digit).alias(
        "digit"
    )
