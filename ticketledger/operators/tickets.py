"""Tickets: order barcode lists, counts per customer, top customers, unused barcodes.

A ticket is a joined (orders row, barcodes row) pair whose barcode is not
null, so copies of either row count once per copy. Instead of materializing
that join, the plans below first reduce each side to counts:

* barcodes to (order_id, barcode, copies) or (order_id, tickets), and
* orders to (order_id, customer_id, copies),

both combined map-side before any shuffle, so a hot order or customer
collapses to one row per task. Tickets of a (customer, order) pair are then
copies(order row) x copies(barcode row), which is exactly what the row-level
join would produce.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


# Lists are built from ranges of 2**LIST_CHUNK_BITS barcode values. A range
# holds at most that many distinct barcodes, so no task sorts more than that
# for one order, however many barcodes the order holds.
LIST_CHUNK_BITS = 16

# Text barcodes are ranged by their first characters; a fixed prefix keeps
# the ranges in the same order as the values.
TEXT_RANGE_PREFIX = 8


def _by(by: Sequence[str]) -> list[str]:
    return list(by or ())


def order_owners(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(order_id, customer_id, owner_copies): orders rows per pair; null order ids dropped."""
    return (orders.where(F.col("order_id").isNotNull())
            .groupBy(*_by(by), "order_id", "customer_id")
            .agg(F.count(F.lit(1)).alias("owner_copies")))


def barcode_copies(barcodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(order_id, barcode, copies) for rows with both values set."""
    return (barcodes.where(F.col("order_id").isNotNull() & F.col("barcode").isNotNull())
            .groupBy(*_by(by), "order_id", "barcode")
            .agg(F.count(F.lit(1)).alias("copies")))


def tickets_per_order(barcodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(order_id, tickets): barcodes rows with that order id and a non-null barcode."""
    return (barcodes.where(F.col("order_id").isNotNull() & F.col("barcode").isNotNull())
            .groupBy(*_by(by), "order_id")
            .agg(F.count(F.lit(1)).alias("tickets")))


def is_text(df: DataFrame, column: str = "barcode") -> bool:
    """Whether barcodes are text (such as 'A1') rather than integers."""
    return isinstance(df.schema[column].dataType, StringType)


def value_range(barcode: F.Column, text: bool = False) -> F.Column:
    """An order-preserving range of barcode values: 2**LIST_CHUNK_BITS integers,
    or the texts sharing their first TEXT_RANGE_PREFIX characters."""
    return F.substring(barcode, 1, TEXT_RANGE_PREFIX) if text else F.shiftright(barcode, LIST_CHUNK_BITS)


def _value_items(barcodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """List items ordered by barcode value: one row per distinct (order, barcode)."""
    return barcode_copies(barcodes, by).select(
        *_by(by), "order_id", value_range(F.col("barcode"), is_text(barcodes)).alias("_chunk"),
        F.col("barcode").alias("_pos"), "barcode", "copies")


def _position_items(barcodes: DataFrame, by: Sequence[str], position: str) -> DataFrame:
    """List items ordered by a position struct (file, row): one row per barcodes row."""
    rows = barcodes.where(F.col("order_id").isNotNull() & F.col("barcode").isNotNull())
    chunk = F.struct(F.col(position)["file"].alias("file"),
                     F.shiftright(F.col(position)["row"], LIST_CHUNK_BITS).alias("row"))
    return rows.select(*_by(by), "order_id", chunk.alias("_chunk"), F.col(position).alias("_pos"),
                       "barcode", F.lit(1).cast("bigint").alias("copies"))


def _sorted_chunks(items: DataFrame, keys: list[str]) -> DataFrame:
    """Group (keys, _chunk, _pos, barcode, copies) into arrays sorted by position, per chunk."""
    return (items.groupBy(*keys, "_chunk")
            .agg(F.sort_array(F.collect_list(F.struct("_pos", "barcode", "copies"))).alias("_items")))


def _expanded(items: str, factor) -> F.Column:
    """The chunk's barcodes, each repeated copies x factor times, in chunk order."""
    return F.flatten(F.transform(
        F.col(items),
        lambda x: F.array_repeat(x["barcode"], (x["copies"] * factor).cast("int"))))


def _assemble(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Concatenate rendered chunk texts in barcode-range order into one list per key."""
    parts = F.sort_array(F.collect_list(F.struct("_chunk", "_text")))
    return (pieces.groupBy(*keys)
            .agg(parts.alias("_parts"), F.sum("_n").alias("n_entries"))
            .select(*keys,
                    F.concat(F.lit("["), F.array_join(F.transform("_parts", lambda p: p["_text"]), ", "),
                             F.lit("]")).alias("barcodes"),
                    F.col("n_entries").cast("bigint").alias("n_entries")))


def _chunk_text(values: F.Column, quoted: bool = False) -> F.Column:
    """Values joined by ', '; text values each in single quotes, as a printed list shows them."""
    texts = values.cast("array<string>")
    if quoted:
        texts = F.transform(texts, lambda v: F.concat(F.lit("'"), v, F.lit("'")))
    return F.array_join(texts, ", ")


def chunk_pieces(chunks: DataFrame, keys: Sequence[str], items: str = "_items") -> DataFrame:
    """Render collected chunk items (barcode, copies) as (keys, _chunk, _text, _n)."""
    keys = list(keys)
    expanded = chunks.select(*keys, "_chunk", _expanded(items, F.lit(1)).alias("_values"))
    quoted = isinstance(expanded.schema["_values"].dataType.elementType, StringType)
    return expanded.select(*keys, "_chunk", _chunk_text(F.col("_values"), quoted).alias("_text"),
                           F.size("_values").cast("bigint").alias("_n"))


def assemble_lists(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate rendered chunks (keys, _chunk, _text, _n) into one '[a, b]' list per key."""
    return _assemble(pieces, list(keys))


def order_barcode_lists(orders: DataFrame, barcodes: DataFrame, by: Sequence[str] = (),
                        with_counts: bool = False, order_by: str | None = None) -> DataFrame:
    """One row per (customer_id, order_id) with tickets: its barcodes as '[a, b]'.

    Barcodes are ascending, or in the order of a position column of the
    barcodes rows (a struct of file and row, see with_file_position) when
    order_by names one. Lists are built per range of barcodes (or of rows)
    and then concatenated, so a bulk order is sorted by many tasks, not one.
    """
    keys = [*_by(by), "order_id"]
    items = _position_items(barcodes, by, order_by) if order_by else _value_items(barcodes, by)
    chunks = _sorted_chunks(items, keys)
    owners = order_owners(orders, by)
    pieces = (chunks.join(owners, keys)
              .select(*_by(by), "customer_id", "order_id", "_chunk",
                      _expanded("_items", F.col("owner_copies")).alias("_values"))
              .select(*_by(by), "customer_id", "order_id", "_chunk",
                      _chunk_text(F.col("_values"), is_text(barcodes)).alias("_text"),
                      F.size("_values").alias("_n")))
    # Without a partitioning of its own, the assembly would reuse the join's, and Spark
    # could not split a bulk order's join. Here only rendered text meets in one task.
    pieces = pieces.repartition(*_by(by), "customer_id", "order_id")
    lists = _assemble(pieces, [*_by(by), "customer_id", "order_id"])
    cols = [*_by(by), "customer_id", "order_id", "barcodes"]
    return lists.select(*cols, "n_entries") if with_counts else lists.select(*cols)


def barcode_lists_by_order(barcodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct non-null order_id of the barcodes table: its non-null barcodes as '[a, b]'.

    Orders whose rows all have a null barcode get '[]'.
    """
    keys = [*_by(by), "order_id"]
    chunks = _sorted_chunks(_value_items(barcodes, by), keys)
    pieces = chunks.select(*keys, "_chunk", _expanded("_items", F.lit(1)).alias("_values")).select(
        *keys, "_chunk", _chunk_text(F.col("_values"), is_text(barcodes)).alias("_text"),
        F.size("_values").alias("_n"))
    lists = _assemble(pieces, keys)
    all_orders = barcodes.where(F.col("order_id").isNotNull()).select(*keys).distinct()
    return (all_orders.join(lists, keys, "left")
            .select(*keys,
                    F.coalesce("barcodes", F.lit("[]")).alias("barcodes"),
                    F.coalesce("n_entries", F.lit(0)).cast("bigint").alias("n_entries")))


def customer_ticket_counts(orders: DataFrame, barcodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(customer_id, total_barcodes): tickets per customer; customers without tickets are absent."""
    keys = [*_by(by), "order_id"]
    credited = order_owners(orders, by).join(tickets_per_order(barcodes, by), keys)
    return (credited.groupBy(*_by(by), "customer_id")
            .agg(F.sum(F.col("owner_copies") * F.col("tickets")).cast("bigint").alias("total_barcodes")))


def _ranking(order_col: str, key_col: str) -> list[F.Column]:
    return [F.desc(order_col), F.asc_nulls_last(key_col)]


def top_n(counts: DataFrame, n: int = 5, by: Sequence[str] = (), value: str = "total_barcodes",
          key: str = "customer_id", carry: Sequence[str] = ()) -> DataFrame:
    """The n rows with the highest value, ties by key ascending with null last, ranked 1..n.

    Without groups this is a top-k (each task keeps its best n rows); with
    groups Spark keeps the best n per group in each task before shuffling.
    `carry` names further columns to keep beside key and value.
    """
    if not isinstance(n, int) or n < 0:
        raise ValueError(f"top n must be a non-negative integer, got {n!r}")
    order = _ranking(value, key)
    if by:
        w = Window.partitionBy(*_by(by)).orderBy(*order)
        ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        return ranked.select(*_by(by), F.col("rank").cast("int").alias("rank"), key, value, *carry)
    best = counts.orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), key, value, *carry)


def top_n_customers(orders: DataFrame, barcodes: DataFrame, n: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Top n customers by tickets: (rank, customer_id, total_barcodes)."""
    return top_n(customer_ticket_counts(orders, barcodes, by), n, by)


def unused_barcodes_count(barcodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows of the barcodes table whose order_id is null; 0 when none."""
    unused = F.count(F.when(F.col("order_id").isNull(), F.lit(1))).cast("bigint").alias("unused_barcodes")
    if by:
        return barcodes.groupBy(*_by(by)).agg(unused)
    return barcodes.agg(unused)
