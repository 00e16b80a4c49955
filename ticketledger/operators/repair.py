"""Repair of sold tickets: one order for each barcode, and a free barcode for every ticket that an order lacks.

Free barcodes are dealt out by number. Tickets to replace and free barcodes are each
numbered without gaps, every task its own rows, and meet on the number. So no task
sees all of them, and no barcode is given twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketledger.errors import TooFewBarcodesError
from ticketledger.operators.skew import skew_join
from ticketledger.session import saved

# What a barcode's row points at, in the order in which one row is preferred to another.
KNOWN_ORDER, UNKNOWN_ORDER, NO_ORDER = 0, 1, 2


def numbered(rows: DataFrame, path: str) -> DataFrame:
    """The rows, written to path, with a column `number` that counts them from 0 without gaps.

    Each task numbers its own rows. Only the tasks' sizes are put in order together.
    """
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    dealt = saved(rows.select("*", F.spark_partition_id().alias("_task"), within.alias("_within")), path)
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("_task").count().select("_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return (dealt.join(F.broadcast(before), "_task").withColumn("number", F.col("_before") + F.col("_within"))
            .drop("_task", "_within", "_before"))


def missing_tickets(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """(order_id, missing): each order's distinct rows without a barcode, or 1 if it has no row at all.

    `orders` has one row per order_id.
    """
    blank = barcodes.where("barcode is null").distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("blank"))
    served = barcodes.select("order_id").distinct().withColumn("served", F.lit(True))
    missing = F.when(F.col("served").isNull(), F.lit(1).cast("bigint")).otherwise(F.col("blank"))
    return (orders.join(served, "order_id", "left").join(blank, "order_id", "left")
            .select("order_id", missing.alias("missing")).where("missing > 0"))


def repair_tickets(orders: DataFrame, barcodes: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Give every barcode at most one order and every order its tickets; returns (replacements, repaired barcodes).

    A barcode sold to several known orders stays with the one that got it first (ties: the lowest order_id).
    The others, and orders with missing tickets, get barcodes that no row assigns to an order. A barcode
    of unknown orders alone stays with the first of them.

    replacements: order_id, withdrawn, missing, new_barcodes, one row per order that gets any.
    repaired: barcode, order_id, one row per barcode, in out_dir/barcodes. It is written last, and not at all
    if there are too few free barcodes, which raises TooFewBarcodesError.
    """
    barcodes = barcodes.select("barcode", "order_id", "issued_at")
    known = orders.where("order_id is not null").select("order_id").distinct()
    uses = barcodes.where("barcode is not null").groupBy("barcode", "order_id").agg(F.min("issued_at").alias("issued_at"))
    kind = (F.when(F.col("order_id").isNull(), NO_ORDER).when(F.col("known").isNull(), UNKNOWN_ORDER).otherwise(KNOWN_ORDER))
    uses = saved(skew_join(uses, known.withColumn("known", F.lit(True)), ["order_id"], "left")
                  .select("barcode", F.struct(kind.alias("kind"), "issued_at", "order_id").alias("use")), f"{out_dir}/work/uses")
    owners = saved(uses.groupBy("barcode").agg(F.min("use").alias("owner"), F.count_if(F.col("use.kind") == KNOWN_ORDER).alias("n_orders")),
                    f"{out_dir}/work/owners")

    shared = owners.where("n_orders > 1").select("barcode", F.col("owner.order_id").alias("keeper"))
    withdrawn = (skew_join(uses.where(F.col("use.kind") == KNOWN_ORDER), shared, ["barcode"])
                 .where("use.order_id != keeper").select("use.order_id", F.col("barcode").alias("withdrawn")))
    blank = (missing_tickets(known, barcodes)
             .select("order_id", F.explode(F.sequence(F.lit(1).cast("bigint"), "missing")).alias("_n"))
             .select("order_id", F.lit(None).cast("bigint").alias("withdrawn")))
    wanted = numbered(withdrawn.unionByName(blank), f"{out_dir}/work/wanted")
    free = numbered(owners.where(F.col("owner.kind") == NO_ORDER).select("barcode"), f"{out_dir}/work/free")
    n_wanted, n_free = wanted.count(), free.count()
    if n_wanted > n_free:
        raise TooFewBarcodesError(f"{n_wanted} tickets need a free barcode, but there are only {n_free}")

    given = saved(wanted.join(free.where(F.col("number") < n_wanted), "number").drop("number"), f"{out_dir}/work/given")
    repaired = (owners.join(given.select("barcode", F.col("order_id").alias("given")), "barcode", "left")
                .select("barcode", F.coalesce("given", "owner.order_id").alias("order_id")))
    ascending = lambda c: F.sort_array(F.collect_list(c))
    replacements = given.groupBy("order_id").agg(ascending("withdrawn").alias("withdrawn"), F.count_if(F.col("withdrawn").isNull()).alias("missing"),
                                                 ascending("barcode").alias("new_barcodes"))
    return replacements, saved(repaired, f"{out_dir}/barcodes")
